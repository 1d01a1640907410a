SELECT project_name, issue_key, time_spent, class_value,
    pkg_files, pkg_loc, pkg_tokens, pkg_cc, pkg_average_loc, pkg_average_cc, pkg_average_tokens,
    list_filter(refactoring_counts, lambda n, i: names.refactorings[i] IN (
        'add_class_annotation', 'add_method_annotation', 'add_parameter', 'add_thrown_exception_type',
        'change_attribute_type', 'change_method_access_modifier', 'change_parameter_type',
        'change_return_type', 'change_variable_type', 'extract_and_move_method', 'extract_attribute',
        'extract_method', 'extract_variable', 'inline_method', 'inline_variable', 'move_and_rename_method',
        'move_attribute', 'move_class', 'move_method', 'pull_up_attribute', 'pull_up_method',
        'remove_method_annotation', 'remove_parameter', 'remove_thrown_exception_type', 'rename_attribute',
        'rename_class', 'rename_method', 'rename_parameter', 'rename_variable'
    )) AS refactoring_counts,
    list_filter(smell_counts, lambda n, i: names.smells[i] NOT IN (
        'ambiguous_interface', 'deep_hierarchy', 'dense_structure', 'duplicate_abstraction',
        'duplicate_code', 'feature_concentration', 'multipath_hierarchy', 'unfactored_hierarchy'
    )) AS smell_counts
FROM (SELECT *, (SELECT v FROM vocabularies v) AS names FROM issue_dataset)
