SELECT project_name, issue_key, time_spent,
    CASE WHEN list_unique(edge[1:61:20]) < 4 THEN 'Medium'
        ELSE ['Low', 'Medium', 'High'][1 + len([e FOR e IN edge[21:41:20] IF e < time_spent])]
    END AS class_3,
    CASE WHEN list_unique(edge[1:61:12]) < 6 THEN 'Medium'
        ELSE ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
            1 + len([e FOR e IN edge[13:49:12] IF e < time_spent])
        ]
    END AS class_5
FROM issue_times JOIN project_time_quantiles USING (project_name)
