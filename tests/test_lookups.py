"""Lookups loaded from text files that are made up for the test."""

from __future__ import annotations

import os
import uuid

from tryline.plans.lookups import LOOKUPS, load_lookups
from tryline.schemas import TABLE_SCHEMAS
from tryline.sources.files import read_published

POSITIONS = '1,prop,"Holds, and ""pushes""\nhard",Front Row, Forwards ,4/5\n-1,unknown,,N/A,"",25_26\n'


def write(folder: str, **lines: str) -> str:
    os.makedirs(folder, exist_ok=True)
    for name in LOOKUPS:
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(",".join(TABLE_SCHEMAS[name].fieldNames()) + "\n" + lines.get(name, ""))
    return folder


def test_lookups_load_whole_or_keep_their_old_table(spark, scratch):
    root = f"{scratch}/lookups-{uuid.uuid4().hex[:8]}"
    rounds = "1,25_26,League,Regular,2025-10-03,2025-10-05\n"
    found = load_lookups(spark, write(f"{root}/text", ref_position=POSITIONS, ref_rounds=rounds), root).collect()
    assert [(r.table_name, r.column_name) for r in found] == [(n, c) for n in LOOKUPS for c in TABLE_SCHEMAS[n].fieldNames()]
    by_column = {(r.table_name, r.column_name): tuple(r)[2:] for r in found}
    assert by_column["ref_position", "position_id"] == ("bigint", 2, 2, 2)
    assert by_column["ref_position", "position_description"] == ("string", 2, 1, 1)
    assert by_column["ref_rounds", "start_date"] == ("date", 1, 1, 1) and by_column["ref_stadium", "latitude"] == ("double", 0, 0, 0)
    stored = {tuple(r) for r in read_published(spark, root, "ref_position").collect()}
    assert stored == {(1, "prop", 'Holds, and "pushes"\nhard', "Front Row", " Forwards ", "4/5"), (-1, "unknown", None, "N/A", None, "25_26")}

    faulty = {"ref_position": "one,prop,d,g,u,1\n", "ref_rounds": rounds + "2,25_26,League\n", "ref_venue_team_mapping": "v1,ash,more\n"}
    found = load_lookups(spark, write(f"{root}/later", ref_match_home_team_override="m1,ash\n", **faulty), root).collect()
    assert {r.table_name for r in found} == set(LOOKUPS) - faulty.keys()
    assert read_published(spark, root, "ref_position").count() == 2 and read_published(spark, root, "ref_rounds").count() == 1
    assert read_published(spark, root, "ref_match_home_team_override").count() == 1
