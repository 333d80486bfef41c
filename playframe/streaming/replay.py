"""Replays stored tables through a streaming job, for backfills or pre-deployment testing."""

from pyspark.sql import DataFrame

from playframe.operators.columns import with_columns
from playframe.sources.files import StoragePath
from playframe.sources.tables import read_table
from playframe.streaming.base import StreamJob


def replay(
    job: StreamJob,
    data_dir: str,
    state_partitions: int | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Split the job's input tables into deliveries, process them in sequence and return the job's result.

    Rows are distributed round-robin, so every delivery mixes early and late rows. The job stops after each
    delivery and restarts from its checkpoint. ``state_partitions`` is passed to ``StreamJob.start``.
    """
    spark = job.spark
    staging_dir = f"{job.landing}/_waiting"
    for name, schema in job.inputs.items():
        input_df = read_table(spark, data_dir, name).select(*schema.names)
        staged_df = with_columns(
            input_df, turn=f"monotonically_increasing_id() % {n_deliveries}"
        )
        staged_df.write.partitionBy("turn").parquet(f"{staging_dir}/{name}")
        if not StoragePath(spark, f"{staging_dir}/{name}/turn=0").exists():
            # Write an empty delivery so the job still runs a first batch and creates its tables.
            input_df.limit(0).write.parquet(f"{staging_dir}/{name}/turn=0")

    for delivery_index in range(n_deliveries):
        for name in job.inputs:
            delivery_path = StoragePath(
                spark, f"{staging_dir}/{name}/turn={delivery_index}"
            )
            if delivery_path.exists():
                delivery_path.move_to(f"{job.landing}/{name}/delivery-{delivery_index}")
        job.start(state_partitions=state_partitions).awaitTermination()
    return job.result()
