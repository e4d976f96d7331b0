"""Activity CSV files of several layouts in one folder."""

from effortlens.plans.jobs import import_activity_csv


def test_every_file_is_read_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.csv").write_text("iid,project,time,datasets\n1,Ships,2024-01-02 03:04:05+00:00,3.0\n")
    (folder / "b.csv").write_text('iid,publications,project,time\n2,7,"Tides, old\nand new",2024-01-02 03:04:05+02:00\n')
    (folder / "c.csv").write_text("iid,project,time,datasets\n3,Wind,,\n")
    (folder / "d.csv").write_text("iid,project,time,datasets\n")
    rows = {r.iid: r for r in import_activity_csv(spark, str(folder), str(tmp_path / "stored")).collect()}
    assert {i: (r.project, r.datasets, r.publications) for i, r in rows.items()} == {
        1: ("Ships", 3, None), 2: ("Tides, old\nand new", None, 7), 3: ("Wind", None, None)}
    assert rows[1].time.hour == 3 and rows[2].time.hour == 1
