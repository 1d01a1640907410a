"""Batch jobs that compose sources, operators and writes into functions of ``(spark, source_dir)``.

``source_dir`` is the directory of raw exports. Jobs that only need the ten warehouse tables also accept a warehouse
directory there. Jobs that persist output take ``warehouse_dir`` and default to a temporary warehouse. If a job can be
expressed in plain SQL, the equivalent query is in ``sql/`` under the job's name.
"""
