"""The live application: topic to raw table to one typed table, which feeds both customer counters.

Every hop reads and writes tables of one schema by name, and all queries run side by
side (:mod:`tidewater.streaming.queries`).  Tables and checkpoints stay below one folder,
so a later run, also in a new session, goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import incremental as inc
from tidewater.operators.parse import parse_records
from tidewater.plans.gold import DEMOGRAPHIC_DIMS, GEOGRAPHY_DIMS
from tidewater.sources.tables import STATE_AND_COUNTER_TABLES, create_schema, create_table, create_view, publish_table
from tidewater.streaming import epochs
from tidewater.streaming.counters import COUNTS, CounterSink
from tidewater.streaming.hops import SILVER_METRICS
from tidewater.streaming.queries import Queries
from tidewater.streaming.sources import FILES_PER_TRIGGER, TOPIC_SCHEMA

COUNTERS = {
    "demographics": ("gold_demographic_state", DEMOGRAPHIC_DIMS, inc.demographic_rows),
    "geography": ("gold_geography_state", GEOGRAPHY_DIMS, None),
}
HOPS = ["users_bronze", "users_silver"]


class LiveApplication:
    """Four queries over the tables ``users_bronze``, ``users_silver``, ``gold_demographics`` and ``gold_geography``.

    ``topic`` defines the stream of topic records.  With an offset ``log``, records get
    the batches and clocks it states, as in a replay; without one, each micro-batch of a
    counter is a batch, and the clock is that of the typed table's micro-batch.  The schema
    is called like the last part of ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, topic: Callable[[], DataFrame], log: DataFrame | None = None, interval: str = "10 seconds"):
        self.spark, self.root, self.topic, self.log = spark, root.rstrip("/"), topic, log
        self.schema = "".join(c if c.isalnum() else "_" for c in self.root.rsplit("/", 1)[-1])
        self._create_tables()
        writers = {"users_bronze": self._bronze, "users_silver": self._silver}
        self.sinks = {}
        for name, (_, dims, derive) in COUNTERS.items():
            nobody = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["user_id", *dims]) + ", injection_timestamp timestamp")
            self.sinks[name] = CounterSink(f"{self.root}/gold_{name}", dims, nobody, derive, logged=log is not None)
            self.sinks[name].store_initial(spark)
            writers[name] = self._counter(name)
        self.queries = Queries(writers, {hop: self.table(hop) for hop in HOPS}, interval)
        self.publish()

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def _create_tables(self) -> None:
        create_schema(self.spark, self.schema, f"{self.root}/schema")
        empty = self.spark.createDataFrame([], TOPIC_SCHEMA)
        columns = {"users_bronze": empty, "users_silver": parse_records(empty)}
        comments = {"users_bronze": "Topic records as they came, unparsed", "users_silver": "Valid customer records, parsed and flattened"}
        for hop in HOPS:
            ddl = ", ".join(f"`{n}` {t}" for n, t in columns[hop].dtypes)
            create_table(self.spark, self.table(hop), ddl, f"{self.root}/{hop}", comments[hop])
        for name in COUNTERS:
            ddl, comment = STATE_AND_COUNTER_TABLES[f"gold_{name}"]
            create_table(self.spark, self.table(f"gold_{name}"), ddl, f"{self.root}/schema/gold_{name}", comment)

    def _writer(self, stream: DataFrame, name: str):
        return stream.writeStream.option("checkpointLocation", f"{self.root}/_checkpoints/{name}").queryName(f"{self.schema}_{name}")

    def _read(self, table: str) -> DataFrame:
        return self.spark.readStream.option("maxFilesPerTrigger", FILES_PER_TRIGGER).table(self.table(table))

    def _bronze(self):
        return self._writer(self.topic().select(*TOPIC_SCHEMA.names), "users_bronze")

    def _silver(self):
        return self._writer(parse_records(self._read("users_bronze"), self.log, observe_as=SILVER_METRICS), "users_silver")

    def _counter(self, name: str):
        return lambda: self._writer(self._read("users_silver"), name).foreachBatch(self.sinks[name])

    def publish(self) -> None:
        """Let readers of the counter and state tables see the newest complete batch."""
        for hop in HOPS:
            self.spark.catalog.refreshTable(self.table(hop))
        for name, (state, dims, _) in COUNTERS.items():
            sink = self.sinks[name]
            newest = epochs.latest_complete(self.spark, sink.root, COUNTS)
            if newest is not None:
                publish_table(self.spark, self.table(f"gold_{name}"), epochs.attempt_path(self.spark, sink.root, COUNTS, newest))
            create_view(self.spark, self.table(state), sink.state_query(self.spark), STATE_AND_COUNTER_TABLES[state][1])

    def read_new_records(self) -> None:
        """Take every record that the topic holds by now through all hops, the two counters at the same time."""
        for hop in HOPS:
            self.queries.finish(hop)
        self.queries.finish(*COUNTERS)
        self.publish()

    def keep_running(self, until, **options) -> None:
        """Run all four queries until the event ``until`` is set."""
        self.queries.keep_running(until, after_check=self.publish, **options)
        self.publish()
