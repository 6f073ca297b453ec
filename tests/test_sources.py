from __future__ import annotations

import json
import os
from clickstar.sources.country_csv import lines_from_file, malformed_country_lines, read_country_csv
from clickstar.sources.product_map import entries_from_file, read_json_map

# A made-up country file: quoted comma, non-ASCII name, quoted and bare empty
# fields, the code NA, leading zeros and one line with an extra field.
COUNTRY_FILE = "\n".join(
    [
        "name,alpha-2,alpha-3,country-code,iso_3166-2,region,sub-region,intermediate-region,region-code,sub-region-code,intermediate-region-code",
        '"Savake, Republic of",FR,FRX,186,ISO 3166-2:FR,Eastvale,Upper Eastvale,Inner Eastvale,142,164,024',
        'Åbelor,ES,ESQ,236,ISO 3166-2:ES,Eastvale,Upper Eastvale,"",142,094,',
        "Rinis,NA,NAQ,812,ISO 3166-2:NA,Farisles,Upper Farisles,,009,158,",
        '"Brytmark, United Realm of",UK,UKX,826,ISO 3166-2:GB,3166-2:GB,Northmarch,Upper Northmarch,"",150,154,""',
    ]
) + "\n"


def test_country_file_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "countries.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(COUNTRY_FILE)
    lines = lines_from_file(spark, path)
    assert [r["line_no"] for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    rows = {r["alpha_2"]: r.asDict() for r in read_country_csv(lines).collect()}
    assert set(rows) == {"FR", "ES", "NA"}
    assert rows["FR"]["name"] == "Savake, Republic of" and rows["FR"]["intermediate_region_code"] == 24
    assert rows["ES"]["name"] == "Åbelor" and rows["ES"]["intermediate_region"] is None
    assert rows["ES"]["intermediate_region_code"] is None and rows["ES"]["sub_region_code"] == 94
    bad = malformed_country_lines(lines).collect()
    assert [(r["line_no"], r["fields"]) for r in bad] == [(5, 12)]


def test_product_map_file_keeps_last_duplicate(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"123": "Ring", " 7": "Band", "0123": "Old ring", "9": null}')
    entries = entries_from_file(spark, path)
    got = {r["product_key"]: r["product_name"] for r in read_json_map(entries).collect()}
    assert got == {"123": "Ring", " 7": "Band", "0123": "Old ring", "9": None}
