SELECT * FROM load_static_metrics
