"""Notices in full and by name, wrapped, commented and mixed."""

from candlewick.llm.licence_scan import RULES, SENTENCES, SIGNALS, scan_licences

BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright
#    notice, this list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above
#    copyright notice, this list of conditions.
{}# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
"""
NAMES = "# 3. Names may not be used to endorse or promote products derived from this software.\n"
TEXTS = {
    1: ("Some words\n\nReleased under the MIT License.", ["MIT"]),
    2: (BSD.format(""), ["BSD-2-Clause"]),
    3: (BSD.format(NAMES), ["BSD-3-Clause"]),
    4: ("Licensed under CC BY-NC 4.0. Licensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0", "CC-BY-NC-4.0"]),
    5: ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    6: ("All rights reserved under a licence of our own.", []),
    7: (None, []), 8: ("", []), 9: ("word " * 50000, []),
    10: ("The MIT License. The MIT License.", ["MIT"]),
    11: ("Some words.\nAll rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
    12: ("Copyright 2020 A. Writer. All rights reserved.\n\n" + BSD.format(NAMES), ["BSD-3-Clause"]),
    13: ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    14: ("// SPDX-License-Identifier: (GPL-2.0-or-later OR Apache-2.0)", ["GPL-2.0-or-later", "Apache-2.0"]),
    15: ("Name: tool\nLicense: MIT\nAuthor: none", ["MIT"]),
    16: ("This program is under GPLv3.", ["GPL-3.0-only"]),
    17: ("License: GPL-3.0+", ["GPL-3.0-or-later"]),
    18: ("License: MIT-0", ["MIT-0"]),
}


def test_notices_are_named(spark):
    df = spark.createDataFrame([(k, t, 0) for k, (t, _) in TEXTS.items()],
                               "id int, text string, licences int")
    rows = {r.id: r for r in scan_licences(df).collect()}
    assert {k: r.licences for k, r in rows.items()} == {k: found for k, (_, found) in TEXTS.items()}
    assert rows[6].unknown_statements == 1 and rows[1].unknown_statements == 0
    assert rows[2].licence_sentences == ["bsd_grant", "bsd_source", "bsd_binary", "bsd_warranty"]
    assert scan_licences(df.limit(0)).count() == 0


def test_tables_agree():
    assert {s for _, sentences in RULES for s in sentences} | {"gpl_warranty"} == set(SENTENCES) - {
        name for name in SENTENCES if not any(name in sentences for _, sentences in RULES)}
    assert all(any(signal in words for signal in SIGNALS) for words in SENTENCES.values())
