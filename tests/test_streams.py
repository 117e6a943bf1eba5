"""Streaming jobs: each block, leg or point counts once, and a stopped job resumes.

Files land in a folder in two rounds; the job runs once after each round on
the same checkpoint, as a job restarted after a stop would.  Page texts are
made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from linkrank.operators import rank as R
from linkrank.sources.tables import ROUTE_LEGS, SAMPLE_POINTS, WIKI_DUMP
from linkrank.streaming import dump_stream, leg_stream, point_stream
from linkrank.streaming.parts import add_part, read_parts

T0 = dt.datetime(2024, 3, 1)


def _block(title: str, body: str) -> str:
    return f"<page><title>{title}</title><revision><text>{body}</text></revision></page>"


def _land(spark, rows, schema, folder: str, name: str) -> None:
    """Write ``rows`` as one Parquet file ``<name>.parquet`` directly in the landing folder."""
    staged = f"{folder}_staged/{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.rename(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def _dump_row(rid: int, title: str, body: str, minutes: int = 0):
    return (rid, "f.xml", rid * 10, T0 + dt.timedelta(minutes=minutes), _block(title, body))


def _dirs(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "checkpoint")


def test_edges_stream_ignores_late_repeats_and_resumes(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_dump_row(1, "A", "[[B]] [[B]]"), _dump_row(2, "B", "[[A]]")], WIKI_DUMP, landing, "one")
    first = dump_stream.stream_dump_to_edges(spark, landing, table, ckpt).count()
    assert first == 3
    _land(spark, [_dump_row(1, "A", "[[B]] [[B]]"), _dump_row(3, "C", "[[A]] [[Z]]")], WIKI_DUMP, landing, "two")
    rows = dump_stream.stream_dump_to_edges(spark, landing, table, ckpt).collect()
    assert sorted((r.record_id, r.src, r.dst) for r in rows) == [
        (1, "A", "B"), (1, "A", "B"), (2, "B", "A"), (3, "C", "A"), (3, "C", "Z")]


def test_state_upsert_merges_links_of_a_page_seen_again(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_dump_row(1, "A", "[[C]]"), _dump_row(2, "B", "[[A]]")], WIKI_DUMP, landing, "one")
    dump_stream.stream_link_state_upsert(spark, landing, table, ckpt)
    _land(spark, [_dump_row(3, "A", "[[B]] [[A]]"), _dump_row(2, "B", "[[A]]")], WIKI_DUMP, landing, "two")
    rows = dump_stream.stream_link_state_upsert(spark, landing, table, ckpt).collect()
    assert sorted((r.page, r.rank, r.links) for r in rows) == [("A", 1.0, ["A", "B", "C"]), ("B", 1.0, ["A"])]


def test_wanted_target_is_retracted_when_its_page_arrives(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_dump_row(1, "A", "[[Wanted]] [[Other]]"), _dump_row(2, "B", "[[Wanted]]")],
          WIKI_DUMP, landing, "one")
    before = dump_stream.stream_red_link_counts(spark, landing, table, ckpt).collect()
    assert sorted((r.target, r.edges, r.sources) for r in before) == [("Other", 1, 1), ("Wanted", 2, 2)]
    _land(spark, [_dump_row(3, "Wanted", "[[A]]")], WIKI_DUMP, landing, "two")
    after = dump_stream.stream_red_link_counts(spark, landing, table, ckpt).collect()
    assert [(r.target, r.edges, r.sources) for r in after] == [("Other", 1, 1)]


def test_ranking_refresh_publishes_the_ranking_of_all_blocks(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_dump_row(1, "A", "[[B]]")], WIKI_DUMP, landing, "one")
    first = dump_stream.incremental_rank_refresh(spark, landing, table, ckpt, steps=1).collect()
    assert [(r.page, r.rank) for r in first] == [("A", 0.15000000000000002)]
    _land(spark, [_dump_row(2, "B", "[[A]]")], WIKI_DUMP, landing, "two")
    second = {r.page: r.rank for r in dump_stream.incremental_rank_refresh(spark, landing, table, ckpt,
                                                                           steps=1).collect()}
    assert second.keys() == {"A", "B"} and abs(second["A"] - 1.0) < 1e-12


def test_ranking_refresh_steps_over_numbers_and_returns_names(spark, tmp_path, monkeypatch):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_dump_row(1, "A", "[[B]] [[B]] [[Red]]"), _dump_row(2, "B", "[[A]] [[B]]"), _dump_row(3, "C", "[[A]]")],
          WIKI_DUMP, landing, "one")
    moved, plain = [], R.pagerank
    monkeypatch.setattr(R, "pagerank", lambda ranks, links, *rest: moved.append(
        {t for _, t in ranks.select("page").dtypes + links.select("src", "dst").dtypes}) or plain(ranks, links, *rest))
    found = {r.page: r.rank for r in dump_stream.incremental_rank_refresh(spark, landing, table, ckpt, steps=1).collect()}
    assert moved == [{"bigint"}]
    assert found == pytest.approx({"A": 0.15 + 0.85 * 1.5, "B": 0.15 + 0.85 * (2 / 3 + 0.5), "C": 0.15})


def _leg(leg_id, origin, departed_hours, reported_days=0.0):
    departed = T0 + dt.timedelta(hours=departed_hours)
    return (leg_id, origin, 7, "QX", departed, departed + dt.timedelta(days=reported_days), 100)


def test_leg_dedup_writes_each_leg_once(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_leg(1, 10, 0), _leg(2, 10, 1), _leg(2, 10, 1)], ROUTE_LEGS, landing, "one")
    leg_stream.stream_leg_dedup(spark, landing, table, ckpt)
    _land(spark, [_leg(1, 10, 0), _leg(3, 11, 50)], ROUTE_LEGS, landing, "two")
    rows = leg_stream.stream_leg_dedup(spark, landing, table, ckpt).collect()
    assert sorted(r.leg_id for r in rows) == [1, 2, 3]


def test_hourly_departures_count_legs_reported_days_late(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_leg(1, 10, 0.5), _leg(2, 10, 300.0)], ROUTE_LEGS, landing, "one")
    leg_stream.stream_hourly_departures(spark, landing, table, ckpt)
    # In report order: departed in hour 0, reported 13 days later, after a leg of day 12 was seen;
    # leg 2 is delivered again.
    _land(spark, [_leg(3, 10, 0.7, reported_days=13), _leg(2, 10, 300.0)], ROUTE_LEGS, landing, "two")
    rows = leg_stream.stream_hourly_departures(spark, landing, table, ckpt).collect()
    counts = {(r.window_start, r.origin_id): r.legs for r in rows}
    assert counts == {(T0, 10): 2, (T0 + dt.timedelta(hours=300), 10): 1}


def test_late_legs_split_and_end_silences(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_leg(1, 10, 0), _leg(2, 10, 30), _leg(3, 10, 42), _leg(4, 11, 5), _leg(5, 12, 100)], ROUTE_LEGS, landing, "one")

    def silences():
        hour = dt.timedelta(hours=1)
        return sorted((r.airport_id, (r.silent_from - T0) / hour, r.silent_until and (r.silent_until - T0) / hour)
                      for r in leg_stream.stream_silent_airports(spark, landing, table, ckpt).collect())

    # Exactly 12 hours, from 30 to 42, are no silence.
    assert silences() == [(10, 0, 30), (10, 42, None), (11, 5, None)]
    _land(spark, [_leg(6, 10, 10.5, reported_days=13), _leg(7, 11, 95, reported_days=9), _leg(1, 10, 0)], ROUTE_LEGS, landing, "two")
    assert silences() == [(10, 10.5, 30), (10, 42, None), (11, 5, 95)]
    assert silences() == [(10, 10.5, 30), (10, 42, None), (11, 5, 95)]


def _point(pid, x, y, hours=0):
    return (pid, 1, T0 + dt.timedelta(hours=hours), x, y)


def test_point_stream_totals_equal_the_batch_answer(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_point(1, 0.1, 0.1), _point(2, 0.9, 0.9), _point(3, None, 0.1)], SAMPLE_POINTS, landing, "one")
    point_stream.stream_point_hit_ratio(spark, landing, table, ckpt)
    _land(spark, [_point(1, 0.1, 0.1), _point(4, 0.5, 0.5)], SAMPLE_POINTS, landing, "two")
    row = point_stream.stream_point_hit_ratio(spark, landing, table, ckpt).first()
    assert (row.hits, row.total, row.estimate) == (2, 4, 2.0)


def test_daily_ratio_counts_points_arriving_out_of_order(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    _land(spark, [_point(1, 0.1, 0.1, hours=1), _point(2, 0.1, 0.1, hours=24 * 6)], SAMPLE_POINTS, landing, "one")
    point_stream.stream_daily_hit_ratio(spark, landing, table, ckpt)
    _land(spark, [_point(3, 0.9, 0.9, hours=2)], SAMPLE_POINTS, landing, "two")
    rows = {str(r.day): (r.hits, r.total) for r in point_stream.stream_daily_hit_ratio(
        spark, landing, table, ckpt).collect()}
    assert rows == {"2024-03-01": (1, 2), "2024-03-07": (1, 1)}


def test_a_replayed_batch_counts_once_and_nothing_is_deleted(spark, tmp_path):
    table, rows = str(tmp_path / "parts"), spark.createDataFrame([("a", 2), ("b", 2)], "k STRING, n INT")
    assert read_parts(spark, table, "k STRING, n INT").collect() == []
    add_part(rows, table, 0)
    add_part(rows, table, 1)
    files = {f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    add_part(rows, table, 1)  # the replay of batch 1
    assert sorted(map(tuple, read_parts(spark, table, "k STRING, n INT").collect())) == [("a", 2, 0), ("a", 2, 1), ("b", 2, 0), ("b", 2, 1)]
    assert files < {f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_many_batches_equal_one(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for i in range(3):
        _land(spark, [_dump_row(i, "A", f"[[B]] [[C{i}]]"), _dump_row(10 + i, f"P{i}", "[[A]] [[B]]")], WIKI_DUMP, landing, f"f{i}")
    for job in (dump_stream.stream_link_state_upsert, dump_stream.stream_red_link_counts, dump_stream.incremental_rank_refresh):
        found = [sorted(map(str, job(spark, landing, str(tmp_path / f"{job.__name__}{n}"), str(tmp_path / f"ckpt-{job.__name__}{n}"),
                                     files_per_batch=n).collect())) for n in (1, 64)]
        assert found[0] == found[1] and found[0]


@pytest.mark.parametrize("job", [dump_stream.stream_dump_to_edges, dump_stream.stream_link_state_upsert, dump_stream.stream_red_link_counts,
                                 dump_stream.incremental_rank_refresh, leg_stream.stream_leg_dedup, leg_stream.stream_hourly_departures,
                                 leg_stream.stream_silent_airports, point_stream.stream_daily_hit_ratio])
def test_an_empty_landing_folder_gives_an_empty_table(spark, tmp_path, job):
    landing, table, ckpt = _dirs(tmp_path)
    os.makedirs(landing)
    assert job(spark, landing, table, ckpt).collect() == []


def test_no_points_give_no_estimate(spark, tmp_path):
    landing, table, ckpt = _dirs(tmp_path)
    os.makedirs(landing)
    assert [tuple(r) for r in point_stream.stream_point_hit_ratio(spark, landing, table, ckpt).collect()] == [(0, 0, None)]
