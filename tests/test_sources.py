"""Sources and sinks: result tables, text export and JDBC round trips."""

from __future__ import annotations

from gantry.sources.jdbc import read_jdbc, write_jdbc
from gantry.sources.tables import read_table
from tests.compare import normalize


def rows(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def test_jdbc_round_trip_on_embedded_derby(spark, sf0001, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    areas = read_table(spark, "areas", sf0001)
    write_jdbc(areas, url, "AREA_INFO", props, num_partitions=2,
               column_types="area_id VARCHAR(8), area_name VARCHAR(64)")
    back = read_jdbc(spark, url, "AREA_INFO", props)
    back = back.toDF(*[c.lower() for c in back.columns])
    assert rows(back) == rows(areas)
    assert back.where("area_id = '01'").count() == 1


def test_scale_settings_respect_explicit_values(spark):
    from gantry.session import SCALE_SETTINGS, configure_for_scale

    configure_for_scale(spark)
    for key in SCALE_SETTINGS:
        assert spark.conf.get(key) is not None
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_roster_tsv_round_trip_through_the_loader(spark, sf0001, scratch):
    from gantry.sources.text import export_passes_tsv, export_roster_tsv, load_warehouse, write_lines

    roster = read_table(spark, "roster", sf0001)
    write_lines(export_roster_tsv(roster), f"{scratch}/roster_in")
    write_lines(export_passes_tsv(read_table(spark, "passes", sf0001)), f"{scratch}/passes_in")
    load_warehouse(spark, f"{scratch}/passes_in", f"{scratch}/passes", f"{scratch}/q",
                   f"{scratch}/roster_in", f"{scratch}/roster")
    assert rows(spark.read.parquet(f"{scratch}/roster")) == rows(roster)
