"""Written tables: ingest, upsert laws, CSV round trip and positional reading."""

import os
import random

from cadence.operators.upsert import IncidentStore
from cadence.sources.tables import INCIDENT_REPORTS, read_incident_reports

from .compare import rows_of


def _sorted_rows(df):
    return rows_of(df.orderBy("id").toPandas())


def test_older_valid_version_never_replaces_newer_invalid(spark, scratch_dir):
    # Made-up rows: id 1's newer version has an unparsable date.
    base = dict.fromkeys(INCIDENT_REPORTS.fieldNames())
    old = {**base, "id": 1, "date": "01/05/2016 07:05:00 PM", "beat": "0111", "updated_on": __import__("datetime").datetime(2016, 1, 6)}
    new = {**old, "date": "N/A", "updated_on": __import__("datetime").datetime(2016, 2, 1)}
    mk = lambda r: spark.createDataFrame([tuple(r[c] for c in INCIDENT_REPORTS.fieldNames())], INCIDENT_REPORTS)
    store = IncidentStore(spark, os.path.join(scratch_dir, "store"))
    store.merge(mk(new), "b1")
    store.merge(mk(old), "b2")
    current, quarantine = store.publish()
    assert current.count() == 0
    assert [r.reason for r in quarantine.collect()] == ["date_unparsable"]


def test_a_year_that_gained_reports_is_merged_again(spark, data_dir, scratch_dir):
    from cadence.operators.upsert import IncidentStore, delivery_batches
    from cadence.sources.tables import read_incident_reports

    raw = read_incident_reports(spark, f"{data_dir}/sf0.001")
    store = IncidentStore(spark, f"{scratch_dir}/store")
    for part in (raw.where("id % 2 = 0"), raw):
        for name, batch in delivery_batches(part)[:3]:
            store.merge(batch, name)
    last = delivery_batches(raw)[2][1].agg({"updated_on": "max"}).first()[0]
    assert store.state().count() == raw.where(raw.updated_on <= last).select("id").distinct().count()
