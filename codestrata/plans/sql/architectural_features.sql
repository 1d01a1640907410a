SELECT project_name, issue_key, time_spent, class_value,
    counts['change_package'] AS change_package,
    counts['extract_and_move_method'] AS extract_and_move_method,
    counts['extract_class'] AS extract_class,
    counts['extract_interface'] AS extract_interface,
    counts['extract_method'] AS extract_method,
    counts['extract_subclass'] AS extract_subclass,
    counts['extract_superclass'] AS extract_superclass,
    counts['inline_method'] AS inline_method,
    counts['move_and_inline_method'] AS move_and_inline_method,
    counts['move_and_rename_class'] AS move_and_rename_class,
    counts['move_and_rename_method'] AS move_and_rename_method,
    counts['move_class'] AS move_class,
    counts['move_method'] AS move_method,
    counts['move_source_folder'] AS move_source_folder,
    counts['pull_up_method'] AS pull_up_method,
    counts['push_down_method'] AS push_down_method,
    counts['rename_method'] AS rename_method
FROM (
    SELECT *, map((SELECT refactorings FROM vocabularies), refactoring_counts) AS counts
    FROM effort_classes JOIN issue_refactorings USING (project_name, issue_key)
)
