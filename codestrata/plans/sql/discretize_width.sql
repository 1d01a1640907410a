SELECT project_name, issue_key, time_spent,
    CASE WHEN low = high THEN 'Medium'
        ELSE ['Low', 'Medium', 'High'][1 + len([i FOR i IN [1, 2] IF i * (high - low) < 3 * (time_spent - low)])]
    END AS class_3,
    CASE WHEN low = high THEN 'Medium'
        ELSE ['Very Low', 'Low', 'Medium', 'High', 'Very High'][
            1 + len([i FOR i IN [1, 2, 3, 4] IF i * (high - low) < 5 * (time_spent - low)])
        ]
    END AS class_5
FROM (
    SELECT *, min(time_spent) OVER project AS low, max(time_spent) OVER project AS high
    FROM issue_times
    WINDOW project AS (PARTITION BY project_name)
)
