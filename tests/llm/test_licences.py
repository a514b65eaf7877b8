from odd_rows import ODD, words

from mailpulse.llm.licences import MIN_DICE, TEMPLATES, license_matches, template_pairs


def test_notices_are_found_in_their_lines(documents):
    rows = [(i, f"{words(40)}\n{text.upper()}\n{words(9)}") for i, (_, text) in enumerate(TEMPLATES)]
    found = {r.doc_id: r for r in license_matches(documents(rows)).collect()}
    for i, (name, _) in enumerate(TEMPLATES):
        assert name in found[i].licenses and found[i].best_dice == 1.0


def test_wrapped_and_edited_notice(documents):
    text = next(t for n, t in TEMPLATES if n == "ISC").replace("any purpose", "every purpose")
    wrapped = text[:70] + "\n" + text[70:]
    row = license_matches(documents([(1, f"intro\n\n{wrapped}\n\nend")])).first()
    assert row.licenses == ["ISC"] and MIN_DICE <= row.best_dice < 1


def test_best_template_is_that_of_all_pairs(documents):
    lines = ["Licensed under the MIT License", "All rights are reserved here", "Released under the old MIT License.", words(12)]

    def best(line):
        own = set(template_pairs(line))
        dice = [(2 * len(own & set(t)) / (len(own) + len(t)), n) for n, t in ((n, template_pairs(x)) for n, x in TEMPLATES)]
        return max((d for d in dice if d[0] >= MIN_DICE), default=(None, None))

    found = license_matches(documents([*enumerate(lines)])).collect()
    assert {r.doc_id: (r.best_dice, r.best_license) for r in found} == {i: best(x) for i, x in enumerate(lines)}


MIT_TEXT = """MIT License

Copyright (c) 2024 Made Up Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n")) + "\nimport os\n"


def test_notices_as_they_stand_in_files_and_pages(documents):
    gpl = next(t for n, t in TEMPLATES if n == "GPL-3.0")
    wrapped = gpl[:80] + "\n" + gpl[80:160] + "\n" + gpl[160:]
    cases = [
        (MIT_TEXT, ["MIT"]),
        (MIT_TEXT.replace("\n", " "), ["MIT"]),
        (commented(MIT_TEXT, "#"), ["MIT"]),
        (commented(MIT_TEXT, " *"), ["MIT"]),
        (commented(f"Copyright 2024 Made Up Author\n\n{wrapped}\n\nThis program is distributed in the hope.", "#"), ["GPL-3.0"]),
        (gpl.replace("GNU General", "GNU Lesser General"), ["LGPL-3.0"]),
        (gpl.replace("GNU General", "GNU Affero General"), ["AGPL-3.0"]),
        ("Copyright 2024 Acme Inc. All rights reserved.", ["all-rights-reserved"]),
        ("© 2019-2024 Made Up Press, all rights reserved", ["all-rights-reserved"]),
        ("Some tool. Released under the MIT License. See the manual for more.", ["MIT"]),
        ("He had the right to a license. They reserved all tables in 2024.", []),
    ]
    found = {r.doc_id: r.licenses for r in license_matches(documents([(i, t) for i, (t, _) in enumerate(cases)])).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}


def test_odd_rows(odd_documents):
    found = license_matches(odd_documents).collect()
    assert len(found) == len(ODD) and all(r.licenses == [] and r.best_license is None for r in found)
    assert license_matches(odd_documents.limit(0)).count() == 0
