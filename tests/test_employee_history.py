"""The employee history against a replay of the files in order."""

from __future__ import annotations

import os

import pytest

from daytally import runs
from daytally.plans import employee_files, employee_history
from daytally.session import run_folder
from daytally.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_history_equals_a_replay(spark, request, tables):
    root = request.getfixturevalue(tables)
    employees = read_table(spark, root, "employees")
    staged = employee_history.stage_files(spark, read_table(spark, root, "employee_files"), run_folder(spark, "history_test"))
    state = {r[0]: [tuple(r), None] for r in employees.collect()}
    closed = []
    for r in sorted(staged.collect(), key=lambda r: r.file_id):
        old = state.get(r.serial_number)
        if old is None or old[0][2:] != tuple(r)[3:]:
            company = r.company_name if old is None else old[0][1]
            if old is not None:
                closed.append((*old[0], old[1], r.file_id))
            state[r.serial_number] = [(r.serial_number, company, *tuple(r)[3:]), r.file_id]
    want = closed + [(*row, since, None) for row, since in state.values()]
    history = runs.employee_history(spark, root)
    got = [tuple(r) for r in history.collect()]
    assert len(got) == len(want) > len(state)
    assert set(got) == set(want)
    again = employee_history.with_files(history, staged)
    assert sorted(map(str, again.collect())) == sorted(map(str, history.collect()))
    last = max(r.file_id for r in staged.collect())
    assert {tuple(r) for r in employee_history.as_of(history, last).collect()} == {row for row, _ in state.values()}


def test_a_broken_file_rejects_itself_alone(spark, scratch):
    os.mkdir(f"{scratch}/in")
    lines = {1: '5,"Acme, ""A""",a,"two\nlines",1\n', 2: "5,Other,b\n", 3: "6,New,c,,\n5,Other,d,,2"}
    for i, text in lines.items():
        with open(f"{scratch}/in/employees_{i}.csv", "w", encoding="utf-8") as f:
            f.write("Serial Number,Company Name,Employee Markme,Description,Leave\n" + text)
    empty = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/odd", "employees").limit(0)
    table = employee_files.load_files(spark, empty, f"{scratch}/in", f"{scratch}/out")
    assert sorted((int(r[0]), *r[1:]) for r in table.collect()) == [(5, 'Acme, "A"', "d", None, 2), (6, "New", "c", None, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == [(2, "field_count")]
