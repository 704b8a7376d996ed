from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import orders
from tributary.schemas import ORDER_EVENT
from tributary.sinks.incremental import incremental_load
from tributary.sinks.topics import to_messages
from tributary.sources.relational import RelationalStore

# Generated order events: any text (control and non-ASCII characters included), optional fields.
text = st.one_of(st.none(), st.text(max_size=12))
event = st.tuples(
    text,
    text,
    text,
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.integers(min_value=-(2**62), max_value=2**62)),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(event, min_size=1, max_size=20))
def test_publish_then_decode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, ORDER_EVENT)
    messages = to_messages(df, [f.name for f in ORDER_EVENT.fields], key=F.col("orderId")).select(
        "key", "value", F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset")
    )
    decoded = orders.decode_orders(messages, keep=[]).select(*[f.name for f in ORDER_EVENT.fields])
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_incremental_load_twice_adds_nothing(spark, scratch):
    rows = [("1", 1.0), ("1", 2.0), (None, 3.0), ("2", 4.0)]
    df = spark.createDataFrame(rows, "order_id string, order_amount double")
    store = RelationalStore(folder=f"{scratch}/db")
    assert incremental_load(df, store, "fact", "order_id", f"{scratch}/staging") == 4
    more = df.unionByName(spark.createDataFrame([("3", 5.0), (None, 6.0)], df.schema))
    assert incremental_load(more, store, "fact", "order_id", f"{scratch}/staging") == 1
    assert incremental_load(more, store, "fact", "order_id", f"{scratch}/staging") == 0
    assert store.read(spark, "fact").count() == 5
