"""CSV tables: fields by header name, exact text, and rows that can't be loaded."""

from tallyframe.plans.csv_load import load_csv_table, load_csv_tables


def test_odd_csv_rows(spark, tmp_path):
    # Made up: quotes, commas, line breaks, an unparseable key, an empty quoted field and a line cut short.
    (tmp_path / "t.csv").write_bytes(
        'target,v_1,ID\n1.5,2,"a ""b"", c\r\nd é"\n3,,12345e678\nx,4,  padded \n5,"",""\n7,8\n'.encode()
    )
    path = str(tmp_path / "t.csv")
    table = load_csv_table(spark, "value_train", path)
    loaded = table.where("NOT quarantined").select("ID", "target", "v_1").collect()
    assert set(map(tuple, loaded)) == {('a "b", c\r\nd é', 1.5, 2.0), ("12345e678", 3.0, None), (None, 5.0, None)}
    aside = table.where("quarantined").select("stored_text.ID", "stored_text.target").collect()
    assert set(map(tuple, aside)) == {("  padded ", "x"), (None, "7")}
    totals = {r["column"]: tuple(r)[2:] for r in load_csv_tables(spark, {"value_train": path}).collect()}
    assert totals == {"ID": (3, 2, 2, 22.0), "target": (3, 2, 3, 9.5), "v_1": (3, 2, 1, 2.0)}
