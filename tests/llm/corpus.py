"""Helpers for building small test corpora and inspecting Spark execution. All texts are synthetic."""

import random
import re
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codestrata.llm import specifications
from tests.building import make_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """document fields kept copies copy_no node chain block spans own weight rank _rank odd.name token_ids round_trip
    removed_spans n_removed_lines shuffle_key groups position bucket path step key part place size shard slot""".split()


def documents(
    spark: SparkSession, data, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = make_df(spark, schema, data)
    extra_columns = (
        F.lit(name).alias(name)
        for name in COLLIDING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns).repartition(3)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8))) for _ in range(count)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{source_dir}/documents.parquet'")
        return conn.sql(specifications.statement(name)).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InArrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )


@contextmanager
def settings(spark: SparkSession, changed: dict):
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def work_of(spark: SparkSession):
    """Capture the block's Spark job count, shuffle write bytes and physical plans. Metrics are populated on exit."""
    metrics = SimpleNamespace()
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    execution_seq = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (execution_seq.apply(index) for index in range(execution_seq.size()))
    metrics.plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_group
    ]
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    metrics.n_jobs = len(job_ids)
    metrics.shuffled_bytes = sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stage_ids
    )
