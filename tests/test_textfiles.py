"""Delimited files as they arrive: own headers per file, quoted line breaks, empty rows."""

import pytest

from segmentkit.operators import deliveries
from segmentkit.sources import textfiles

# made up for the tests
ROWS = [("001", ' "quoted", and spaced ', "line\nbreak"), ("2", "Käse\r\nbrot", None), ("3", "a,b;c", '""'), (" ", "\\n \\", "'")]


def write(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_values_survive_a_round_trip(spark, tmp_path):
    frame = spark.createDataFrame([*ROWS, (None, None, None), ("", "", "x")], "a string, `b c` string, d string").repartition(3)
    textfiles.write_delimited(frame, str(tmp_path / "out"), ";")
    back = textfiles.read_delimited(spark, str(tmp_path / "out"), ["d", "a", "b c"], ";")
    assert {(r.a, r["b c"], r.d) for r in back.collect()} == {*ROWS, (None, None, "x")}


def test_each_file_has_its_own_header(spark, tmp_path):
    write(tmp_path / "in", "1.csv", '﻿" Row  No ",Full Name ,other\r\n1,"Ann\nLee",x\r\n,,\r\n2,,\r\n')
    write(tmp_path / "in", "2.csv", "name,row no\n Bo ,3\n,\n")
    write(tmp_path / "in", "3.csv", "")
    found = textfiles.read_delimited(spark, str(tmp_path / "in"), {"row no": [], "name": ["full name"]})
    assert {tuple(r) for r in found.collect()} == {("1", "Ann\nLee"), ("2", None), ("3", " Bo ")}


def test_missing_files_and_columns_stop_the_run(spark, tmp_path):
    write(tmp_path / "in", "1.csv", "a,b\n1,2\n")
    write(tmp_path / "in", "2.csv", "a,a,b\n1,2,3\n")
    for columns in (["a", "c"], ["a", "b"]):
        with pytest.raises(textfiles.MissingColumn):
            textfiles.read_delimited(spark, str(tmp_path / "in"), columns)
    branches = spark.createDataFrame([(1, "One")], "location_id long, branch_name string")
    for files in ({}, {1: str(tmp_path / "absent")}):
        with pytest.raises(FileNotFoundError):
            deliveries.union_branch_exports(spark, files, branches)


def test_old_and_new_wordings_give_the_same_answers(spark, tmp_path):
    plain = {"row_seq": "7", "respondent_name": "Made Up", "email": "", **{code: f" {code} " for code in deliveries.QUESTIONS}}
    files = {}
    for panel, wording in (("old", 0), ("new", -1)):
        headings = [*list(plain)[:3], *[f'"{texts[wording]}"' for texts in deliveries.QUESTIONS.values()]]
        write(tmp_path / panel, "answers.csv", ",".join(headings) + "\n" + ",".join(plain.values()) + "\n")
        files[panel] = str(tmp_path / panel)
    old, new = deliveries.conform_survey_exports(spark, files).orderBy(deliveries.F.col("panel").desc()).collect()
    assert old[2:] == new[2:] and old[0] == new[0] == 7 and old.l_r == " l_r " and old.email_key == "Anonymous"
    write(tmp_path / "old", "more.csv", ",".join(list(plain)[:-1]) + "\n")
    with pytest.raises(textfiles.MissingColumn):
        deliveries.conform_survey_exports(spark, files)
