"""Folders and text files as tables."""

import os
import re

from namelens.plans import history_jobs, records_jobs
from namelens.sources import files
from namelens.sources.git_log import commits_from_log


def write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def test_all_files_are_found_and_measured(spark, scratch):
    # Made up for the test: names that Spark's own file sources leave out, at several depths.
    inside = {"A.java": b"abc", "_B.java": b"", ".git/C.java": b"1", "a b/c/d/e/Æ%20 #.java": b"\xc3\x86",
              "x/y/z.txt": b"", "x/.java": b"12"}
    for name, content in inside.items():
        write(f"{scratch}/one/{name}", content)
    write(f"{scratch}/two/A.java", b"12345")
    os.makedirs(f"{scratch}/two/empty/folder")
    places = spark.createDataFrame([("r", 1, f"{scratch}/one"), ("007", 2, f"file:{scratch}/two/"),
                                    ("f", 3, f"{scratch}/two/A.java")], "repo string, n int, folder string")
    got = {(r.repo, r.n, r.path): r.file_size for r in files.files_in(places).collect()}
    assert got == {("r", 1, name): len(content) for name, content in inside.items()} | {
        ("007", 2, "A.java"): 5, ("f", 3, ""): 5}


def test_checkout_fix_counts(spark, scratch):
    write(f"{scratch}/in/src/_A.java", b"class A {}")
    write(f"{scratch}/in/B.java", b"")
    write(f"{scratch}/in/B.JAVA", b"")
    checkouts = spark.createDataFrame([("r", f"{scratch}/in")], "repo string, folder string")
    commits = spark.sql("""select 'r' repo, id commit_id, timestamp'2024-01-01' committed_at, message from values
        ('1', 'Fix it'), ('1', 'Fix it'), ('2', 'ok\\nREVERT fix'), ('3', 'revert'), ('4', 'rest') as (id, message)""")
    changes = spark.sql("""select 'r' repo, id commit_id, path, 'M' status from values
        ('1', 'src/_A.java'), ('2', 'src/_A.java'), ('3', 'src/_A.java'), ('4', 'B.java') as (id, path)""")
    for extra, fixes in (((), 2), (("revert",), 3)):
        out = f"{scratch}/lines{fixes}"
        rows = history_jobs.checkout_fix_counts(checkouts, commits, changes, out, extra).collect()
        assert sorted(map(tuple, rows)) == [("r", "B.java", "B.java", 0, 0), ("r", "src/_A.java", "_A.java", fixes, 10)]
        assert sorted(r.value for r in spark.read.text(out).collect()) == ["B.java:0:0", f"_A.java:{fixes}:10"]


def test_lines_survive_every_split(scratch):
    text = "﻿a\r\n\r\n\rb\n c \r\r\nlong line é\n\nend".encode()
    write(f"{scratch}/t", text)
    system, path = files.open_folder(f"{scratch}/t")
    want = re.split(b"\r\n|\r|\n", text)
    with system.open_input_file(path) as file:
        for size in range(1, len(text) + 2):
            got = [line for start in range(0, len(text), size)
                   for line in files.lines_of_part(file, start, min(start + size, len(text)))]
            assert got == want, size


def test_metrics_from_text_files(spark, scratch):
    # The mark before the first name belongs to it; runs keep their zeros and spaces.
    write(f"{scratch}/007/method_ids", "﻿A.java:getName:x\r\nA.java:run:\"y\rA.java:run:z\n".encode())
    write(f"{scratch}/007/method_map/part-0", b"A.java:run:go\n")
    write(f"{scratch}/007/method_map/_SUCCESS", b"A.java:run:stop\n")
    write(f"{scratch}/007/bugs", b"Already up-to-date.\nA.java:3:70\nA.java:3:70")
    places = spark.createDataFrame([(run, output, f"{scratch}/007/{output}") for run in ("007", " 7 ")
                                    for output in ("method_ids", "method_map", "bugs")],
                                   "run string, output string, folder string")
    rows = sorted(map(tuple, records_jobs.metrics_from_text_files(places).collect()))
    assert rows == [(run, "A.java", 3, 70, 3.0, 2, 2.0, 1, 3.0, 1) for run in (" 7 ", " 7 ", "007", "007")]


def test_commits_from_log(spark, scratch):
    # Made up for the test: messages with every kind of line break, and one that is empty.
    message = "﻿Fix\r\n\r\n\tx\ry \n"
    write(f"{scratch}/log", f"\x1ec1\x1f{message}\x1f\nb c.java\na.java\n\x1ec2\x1f\x1f\n".encode())
    logs = spark.createDataFrame([("007", f"{scratch}/log")], "repo string, folder string")
    assert sorted(map(tuple, commits_from_log(logs).collect())) == [
        ("007", "c1", message, ["a.java", "b c.java"]), ("007", "c2", "", [])]
