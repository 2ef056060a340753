import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

# Python workers import the library too, whatever folder the tests start in.
os.environ["PYTHONPATH"] = os.pathsep.join([sys.path[1], os.environ.get("PYTHONPATH", "")])

from triplake import schemas
from triplake.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # A private checkpoint folder for the tests, only when the environment names none.
    if not os.environ.get("SPARK_CONF_DIR") and not _defaults_checkpoint():
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="triplake-tests-")
    session = build_session("local[4]", "triplake-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _defaults_checkpoint() -> bool:
    import pyspark
    conf = os.path.join(os.path.dirname(pyspark.__file__), "conf", "spark-defaults.conf")
    if not os.path.exists(conf):
        return False
    with open(conf) as f:
        return any(line.strip().startswith("spark.checkpoint.dir") for line in f)


VALID_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2025, 8, 10, 10, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2025, 8, 10, 10, 20, 0),
    "passenger_count": 1,
    "trip_distance": 2.5,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "fare_amount": 12.5,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 19.5,
    "congestion_surcharge": 2.5,
    "Airport_fee": 0.0,
    "cbd_congestion_fee": 0.75,
}


def trips_frame(spark, rows, month="2025-08"):
    """Trip records built from overrides of one valid trip; source_row numbers them."""
    data = []
    for i, over in enumerate(rows):
        r = dict(VALID_TRIP)
        r.update(over)
        r.setdefault("source_month", month)
        r["source_month"] = over.get("source_month", month)
        r["source_row"] = over.get("source_row", i)
        data.append(tuple(r[c] for c in schemas.TRIP_RECORD_SCHEMA.fieldNames()))
    return spark.createDataFrame(data, schemas.TRIP_RECORD_SCHEMA)


def ts(h, m, s=0, day=10):
    return dt.datetime(2025, 8, day, h, m, s)
