"""Line numbers of files that several tasks read, and the first load from them."""

from landfall.records import CUSTOMER, ORDER
from landfall.sinks.initial import load_exports
from landfall.sinks.tables import TargetTable
from landfall.sources.exports import export_lines


def test_numbers_do_not_depend_on_how_files_are_divided(spark, tmp_path):
    files = {"a.csv": [f"{i},é{'x' * (i % 40)}" if i % 7 else "" for i in range(500)], "b.csv": ["one line"], "c.csv": []}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(x + "\r\n" for x in lines).encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("137", "1000", "1g"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            got = export_lines(spark, str(tmp_path), ORDER).collect()
            for name, lines in files.items():
                mine = {r["line_no"]: r["value"] for r in got if r["file_path"].endswith(name)}
                assert mine == dict(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_first_load_takes_the_last_customer_line(spark, tmp_path):
    (tmp_path / "c.csv").write_text("id,name,city\n1,Ann,Oslo\n2," + "x" * 300 + ",Rome\n1,Ann,Bergen\n1,bad\n")
    (tmp_path / "o.csv").write_text("10,1,5\n\n11,2,6\n12,3,7\n10,1,5\nx\n")
    target = TargetTable(spark, str(tmp_path / "target"))
    rows = load_exports(target, export_lines(spark, str(tmp_path / "c.csv"), CUSTOMER), export_lines(spark, str(tmp_path / "o.csv"), ORDER))
    assert sorted((r["order_id"], r["city"], r["line_no"], r["customer_line_no"]) for r in rows.collect()) == [(10, "Bergen", 1, 4), (10, "Bergen", 5, 4)]
    assert target.contents().count() == 2 and target.quarantined().count() == 1
    assert spark.read.parquet(f"{target.root}/rejects").count() == 2
