"""Record linkage on invented people."""

import random
import tempfile
from datetime import date, timedelta

from medtally.plans import registry

SCHEMA = "patient_id bigint, patient_name string, gender string, birth_date date, address_line string, facility_code int"


def test_entries_of_one_person_are_linked(spark):
    # All people are made up for this test.
    draw = random.Random(2)
    part = lambda: "".join(draw.choices("abcdeiklmnorstu", k=6))
    people = [(i, f"{part()} {part()}", draw.choice("FM"), date(1950, 1, 1) + timedelta(days=draw.randrange(20000)), part(), draw.randrange(9)) for i in range(600)]
    second, expected = [], set()
    for i, name, gender, born, address, facility in people[:80]:
        changed = [(name[:2] + name[3:], born, gender), (" ".join(name.split()[::-1]).upper(), born, gender), (f" {name} ", born + timedelta(days=1), gender), (name, born, None)]
        name, born, gender = changed[i % 4]
        second.append((1000 + i, name, gender, born, address if gender else None, facility))
        expected.add((i, 1000 + i))
    blank = [(5000, "", "F", date(2000, 1, 1), "x", 1), (5001, None, "F", date(2000, 1, 1), "x", 1), (5002, people[0][1], "F", None, "x", 1)]
    table = spark.createDataFrame(people + second + blank, SCHEMA)
    found = registry.patient_links(table, tempfile.mkdtemp(prefix="medtally-test-")).collect()
    assert {(r.id_a, r.id_b) for r in found} == expected and len(found) == 80
    assert all(0.5 <= r.match_probability <= 1 for r in found)
    assert registry.patient_links(table.limit(0), tempfile.mkdtemp(prefix="medtally-test-")).count() == 0
