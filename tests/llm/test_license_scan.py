from __future__ import annotations

import textwrap

from balancete.llm.license_scan import LicenseRules, scan_licenses
from balancete.llm.license_sentences import RULES, SENTENCES

KNOWN = LicenseRules(SENTENCES, RULES)


def names(text):
    return [found["license"] for found in KNOWN.scan(text)]


def test_every_rule_is_found_in_its_own_text_however_it_is_wrapped():
    for name, rule in RULES:
        text = "\n".join(SENTENCES[i] for i in rule)
        for shown in (text, text.upper(), "\n".join(textwrap.wrap(text, 60)), "\n".join(f" * {x}" for x in textwrap.wrap(text, 70))):
            assert names(f"Some words before.\n\n{shown}\n\nWords after.") == [name], (name, shown)


def test_source_headers():
    """Notices that follow a copyright line without a full stop."""
    mit = " ".join(SENTENCES[f"mit-{x}"] for x in ("grant", "notice", "warranty", "liability"))
    for name, text in (("MIT", mit), ("ISC", SENTENCES["isc-grant"]), ("LGPL-2.1-or-later", SENTENCES["lgpl-2.1-free"])):
        for mark, between in ((" * ", [""]), ("# ", [""]), ("// ", []), ("", [])):
            lines = ["Copyright (c) 2020 The Authors", *between, *textwrap.wrap(text, 70)]
            header = "\n".join((mark + line).rstrip() for line in lines)
            assert names(f"/*\n{header}\n */\nint main() {{}}\n") == [name], header


def test_spdx_lines():
    assert names("// SPDX-License-Identifier: MIT\nint x;") == ["MIT"]
    assert names("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */") == ["GPL-2.0-or-later", "BSD-3-Clause"]
    assert names("SPDX-License-Identifier:\n") == []


def test_order_and_distance_matter():
    grant, source, binary, last = (SENTENCES[f"bsd-{x}"] for x in ("grant", "source", "binary", "names"))
    assert names(" ".join([grant, source, binary])) == ["BSD-2-Clause"]
    assert names(" ".join([grant, source, binary, last])) == ["BSD-3-Clause"]
    assert names(" ".join([source, grant, binary])) == []
    assert names(" ".join([grant, "An unknown sentence.", source, binary])) == ["BSD-2-Clause"]
    assert names(" ".join([grant, *["An unknown sentence."] * 9, source, binary])) == []


def test_places_and_notices_inside_text():
    text = "A title without a stop\nReleased under the MIT License. More words.\nLicensed under CC BY-NC 4.0.\nThe end"
    found = KNOWN.scan(text)
    assert [text[f["start"] : f["end"]] for f in found] == ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    assert names("We licensed the film. It was released under the old law.") == []


def test_one_row_per_document(documents):
    rows = [(1, None), (2, ""), (3, "x " * 50_000 + ". Licensed under CC BY 4.0."), (3, "no notice"), (4, "licence")]
    found = scan_licenses(documents(rows).withColumnRenamed("lang", "found")).collect()
    assert sorted((r.row.doc_id, [f.license for f in r.found]) for r in found) == [(1, []), (2, []), (3, []), (3, ["CC-BY-4.0"]), (4, [])]
    assert scan_licenses(documents([])).count() == 0


def test_usual_variants_of_known_sentences():
    """Notices as projects write them, not built from the table of sentences."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
    notices = {
        bsd: ["BSD-3-Clause"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details": ["MIT"],
        "This project is licensed under the Apache License 2.0 - see the LICENSE file for details.": ["Apache-2.0"],
        "See the LICENSE file for details.": [],
        "Neither the name of the dog nor the names of its owners are known.": [],
    }
    rules = LicenseRules(SENTENCES, RULES)
    assert {text: [found["license"] for found in rules.scan(text)] for text in notices} == notices
    mit = " ".join(SENTENCES[part] for part in ("mit-grant", "mit-notice", "mit-warranty", "mit-liability"))
    longer = mit.replace("this permission notice", "this permission notice (including the next paragraph)")
    assert longer != mit and [found["license"] for found in rules.scan(longer)] == ["MIT"]
