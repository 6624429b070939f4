"""What jobs write beside their results: rejected and late rows, and runs that share a folder."""

import glob

import pytest

from rivulet.jobs import lines, queue, sensors, streams
from rivulet.jobs.lines import sensor_csv_table
from rivulet.session import shared_dir


def written(spark, name, part):
    """Rows in the given part of all folders of a job."""
    folders = sorted(glob.glob(f"{shared_dir(spark)}/{name}-*/**/{part}", recursive=True), key=lambda f: f.count("/"))
    return sum(spark.read.parquet(folder).count() for folder in folders)


@pytest.mark.parametrize("job, name, rejected", [
    (queue.car_speed_hash_upsert, "traffic_messages", queue.car_line_quarantine),
    (lines.sensor_log_jump_alert, "sensor_log_jumps", lines.sensor_line_quarantine),
    (streams.sensor_append_stream, "sensor_append_stream", lines.sensor_line_quarantine)])
def test_rejected_rows_are_kept(spark, sf0001, job, name, rejected):
    before = written(spark, name, "valid=false")
    job(spark, sf0001).count()
    assert written(spark, name, "valid=false") - before == rejected(spark, sf0001).count() > 0


def test_late_rows_have_their_own_folder(spark, sf0001):
    for job, name in ((sensors.sensor_window_lateness, "sensor_window_lateness"), (sensors.sensor_coldest_stream, "sensor_coldest_stream")):
        before = written(spark, name, "kind=late")
        late = job(spark, sf0001).where("kind = 'late'").count()
        assert written(spark, name, "kind=late") - before == late > 0


def test_runs_share_a_folder_but_not_their_results(spark, sf0001, tmp_path):
    for job in (lines.sensor_line_ingest, queue.car_line_ingest, lines.raw_traffic_ingest, sensors.temperature_side_output,
                lines.sensor_csv_filter_export):
        out = f"{tmp_path}/{job.__name__}"
        first = job(spark, sf0001, out=out).count()
        assert job(spark, sf0001, out=out).count() == first > 0


def test_well_formed_lines_become_a_named_table(spark, tmp_path):
    rows = [("sensor_1,1772409786,21.5",), ("",), ("sensor_2,-5,3",)]
    spark.createDataFrame(rows, "value string").write.parquet(f"{tmp_path}/sensor_log.parquet")
    assert [tuple(r) for r in sensor_csv_table(spark, str(tmp_path), view="lines_table").orderBy("id").collect()] == [
        ("sensor_1", 1772409786, 21.5), ("sensor_2", -5, 3.0)]
    assert spark.sql("SELECT max(temperature) FROM lines_table").first()[0] == 21.5
