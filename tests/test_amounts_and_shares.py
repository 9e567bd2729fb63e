"""Dollar totals by area and monthly version shares against plain Python; record types and deeply nested lines."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tessera.plans import people
from tessera.sources.jsonl import infer_json_schema


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_people_usd_by_area(spark, test_data_dir, name):
    folder = os.path.join(test_data_dir, name)
    lines = {line for r in spark.read.parquet(f"{folder}/landing_files.parquet").where("path like 'people/%'").collect() for line in r.content.split("\n")}
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for line in lines:
        try:
            person = json.loads(line, strict=False)
        except ValueError:
            continue
        if not isinstance(person, dict):
            continue
        address = person.get("address")
        code = re.match("[0-9]{4}", str(address.get("postcode"))) if isinstance(address, dict) else None
        row = want[code and code[0]]
        row[0] += 1
        price = person.get("price")
        for m in re.finditer(r"USD ([0-9]+),?([0-9]+).[0-9]+", str(price) if price is not None else ""):
            number = m[0].replace("USD ", "").replace(",", "")
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", number):
                row[1] += 1
                row[2] += Decimal(number)
    got = {r.area: [r.people, r.amounts, r.total] for r in people.people_usd_by_area(spark, folder).collect()}
    assert got == dict(want) and len(got) > 10


def test_nested_fields_of_a_record_type_are_needed(spark):
    found = infer_json_schema(spark.createDataFrame([('{"name": "a", "phone": "1", "address": {"street": "s"}}',)], "line string"))
    with pytest.raises(people.RecordTypeError, match="address.number, address.postcode"):
        people.require_fields(found, people.PERSON)


def test_deeply_nested_lines_have_a_schema(spark):
    lines = ['{"a": ' + "[" * 985 + "]" * 985 + "}", '{"b": ' + '{"c": ' * 300 + "1" + "}" * 300 + "}"]
    schema = infer_json_schema(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert schema.fieldNames() == ["a", "b"]
