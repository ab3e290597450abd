import hashlib
import re

import pytest

from harrow.llm import decontamination
from harrow.llm.licence_scan import scan_licences
from harrow.llm.licence_texts import TEXTS
from tests.llm.rows import frame, made_up_texts


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_contamination_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = made_up_texts()
    items = [(k, " ".join(words(rows[5 * k][1])[3 : 12 + 4 * k])) for k in range(6)]
    items += [(None, "x1"), (70, "été THE"), (71, ""), (72, None), (2, rows[11][1])]
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(0, len(own) - 10) + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(item)
    expected = {}
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        ids = sorted(str(i) for i in found if i is not None)
        expected[doc_id] = (len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(frame(spark, rows), benchmark).collect()
    names = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in found} == expected
    clean = decontamination.find_contamination(frame(spark, rows), benchmark.limit(0))
    assert clean.where("contaminated").count() == 0


def test_every_known_licence_is_found(spark):
    rows = [(k, f"some words\n{text.upper()}\nmore words") for k, (_, text) in enumerate(TEXTS)]
    rows += [(90, None), (91, "x\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."), (92, "a licence to fish")]
    found = {r.doc_id: r.licences for r in scan_licences(frame(spark, rows)).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(TEXTS)} | {90: [], 91: ["MIT", "CC-BY-NC-4.0"], 92: []}


def test_common_notices_and_spdx_lines(spark):
    gnu = (
        "This {} is free software{} you can redistribute it and/or\nmodify it under the terms of the GNU {} License as"
        " published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.\n"
    )
    by_sa = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    cases = [
        (by_sa, ["CC-BY-SA-4.0"]),
        (by_sa.replace("ShareAlike 4.0 International", "NonCommercial-NoDerivs 3.0 Unported"), ["CC-BY-NC-ND-3.0"]),
        (gnu.format("library", ";", "Lesser General Public", ";", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu.format("program", ":", "Affero General Public", ",", "3"), ["AGPL-3.0-or-later"]),
        (gnu.format("program", ":", "General Public", ",", "3"), ["GPL-3.0-or-later"]),
        (gnu.format("program", ";", "General Public", ";", "2"), ["GPL-2.0-or-later"]),
        ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */\nint x;", ["GPL-2.0-only"]),
        ("# spdx-license-identifier: (mit OR Apache-2.0) AND OFL-1.1\nReleased under the ISC License.", ["MIT", "Apache-2.0", "OFL-1.1", "ISC"]),
        ("SPDX-License-Identifier: MIT import os", ["MIT"]),
        ("An SPDX-License-Identifier: line names the licence of a file.", []),
        ("SPDX-License-Identifier:", []),
        ("MIT", []),
        ("SPDX-License-Identifier: " + " (" * 100_000, []),
    ]
    found = {r.doc_id: r for r in scan_licences(frame(spark, [(k, text) for k, (text, _) in enumerate(cases)])).collect()}
    assert [found[k].licences for k in range(len(cases))] == [names for _, names in cases]
    assert all(r.n_unclaimed == 0 for r in found.values())
