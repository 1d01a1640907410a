-- The names behind the count lists and features, in order.
SELECT
    [
        'add_attribute_annotation', 'add_attribute_modifier', 'add_class_annotation',
        'add_method_annotation', 'add_method_modifier', 'add_parameter', 'add_parameter_annotation',
        'add_parameter_modifier', 'add_thrown_exception_type', 'add_variable_annotation',
        'add_variable_modifier', 'change_attribute_access_modifier', 'change_attribute_type',
        'change_method_access_modifier', 'change_package', 'change_parameter_type', 'change_return_type',
        'change_thrown_exception_type', 'change_variable_type', 'encapsulate_attribute',
        'extract_and_move_method', 'extract_attribute', 'extract_class', 'extract_interface',
        'extract_method', 'extract_subclass', 'extract_superclass', 'extract_variable', 'inline_method',
        'inline_variable', 'merge_attribute', 'merge_parameter', 'merge_variable',
        'modify_attribute_annotation', 'modify_class_annotation', 'modify_method_annotation',
        'modify_parameter_annotation', 'modify_variable_annotation', 'move_and_inline_method',
        'move_and_rename_attribute', 'move_and_rename_class', 'move_and_rename_method', 'move_attribute',
        'move_class', 'move_method', 'move_source_folder', 'parameterize_attribute',
        'parameterize_variable', 'pull_up_attribute', 'pull_up_method', 'push_down_attribute',
        'push_down_method', 'remove_attribute_annotation', 'remove_attribute_modifier',
        'remove_class_annotation', 'remove_method_annotation', 'remove_method_modifier', 'remove_parameter',
        'remove_parameter_annotation', 'remove_parameter_modifier', 'remove_thrown_exception_type',
        'remove_variable_annotation', 'remove_variable_modifier', 'rename_attribute', 'rename_class',
        'rename_method', 'rename_parameter', 'rename_variable', 'reorder_parameter', 'replace_attribute',
        'replace_attribute_with_variable', 'replace_variable_with_attribute', 'split_attribute',
        'split_parameter', 'split_variable'
    ] AS refactorings,
    [
        'abstract_function_call_from_constructor', 'ambiguous_interface', 'broken_hierarchy',
        'broken_modularization', 'complex_conditional', 'complex_method', 'cyclic_dependency',
        'cyclic_hierarchy', 'cyclically-dependent_modularization', 'deep_hierarchy',
        'deficient_encapsulation', 'dense_structure', 'duplicate_abstraction', 'duplicate_code',
        'empty_catch_clause', 'feature_concentration', 'feature_envy', 'god_component',
        'hub-like_modularization', 'imperative_abstraction', 'insufficient_modularization',
        'long_identifier', 'long_method', 'long_parameter_list', 'long_statement', 'magic_number',
        'missing_default', 'missing_hierarchy', 'multifaceted_abstraction', 'multipath_hierarchy',
        'rebellious_hierarchy', 'scattered_functionality', 'unexploited_encapsulation',
        'unfactored_hierarchy', 'unnecessary_abstraction', 'unstable_dependency', 'unutilized_abstraction',
        'wide_hierarchy'
    ] AS smells,
    [
        'commits_loc_added', 'commits_loc_removed', 'commits_code_churn', 'n_commits', 'pkg_files',
        'pkg_loc', 'pkg_tokens', 'pkg_cc', 'pkg_average_loc', 'pkg_average_cc', 'pkg_average_tokens'
    ] || refactorings || smells AS features
