"""Licences that share wording are told apart. Names of holders are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tideline.llm import licences

KNOWN = licences.compile_notices(licences.NOTICES)
GNU = (
    "%s is free software%s you can redistribute it and/or modify it under the terms of the GNU %sGeneral Public License "
    "as published by the Free Software Foundation, either version %s of the License, or (at your option) any later version."
)
BSD = """Copyright (c) 2020, Example Org. Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
%sTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
NAMES = """* Neither the name of Example Org nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""


def _found(text: str) -> list[str]:
    data = np.frombuffer(text.encode(), np.uint8)
    return sorted({x[3] for x in licences.find(data, np.array([0, len(data)]), KNOWN)})


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (GNU % ("This program", ";", "", "2"), "GPL-2.0"),
        (GNU % ("This program", ":", "", "3"), "GPL-3.0"),
        (GNU % ("This program", ":", "Affero ", "3"), "AGPL-3.0"),
        (GNU % ("This library", ";", "Lesser ", "2.1"), "LGPL-2.1"),
        (BSD % "", "BSD-2-Clause"),
        (BSD % NAMES, "BSD-3-Clause"),
    ],
)
def test_notices_with_common_wording(text, licence):
    assert _found("Some words before. " + text + " And after.") == [licence]


@pytest.mark.parametrize("licence", ["AGPL-3.0", "Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"])
def test_whole_texts(licence):
    assert _found("Some words before. " + licences.NOTICES[licence][-1] + " And after.") == [licence]


def test_licences_side_by_side_are_all_found():
    assert _found(GNU % ("This program", ";", "", "2") + " " + BSD % "") == ["BSD-2-Clause", "GPL-2.0"]


@pytest.mark.parametrize(
    ("text", "licence"),
    [
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0"]),
        ("License: MIT", ["MIT"]),
        ("Name: example\nLicense: BSD-3-Clause\nSize: 3", ["BSD-3-Clause"]),
        ("Licensed under the MIT license.", ["MIT"]),
        ("Code is available under the Apache License 2.0", ["Apache-2.0"]),
        ("You may use it under the ISC License, or under the Mozilla Public License 2.0.", ["ISC", "MPL-2.0"]),
        ("A driving license is needed. MIT researchers agree that the license matters.", []),
        ("The license of the Apache helicopter pilot, under the rules of 2.0", []),
        ("MIT", []),
    ],
)
def test_short_forms(text, licence):
    assert _found(text) == licence


def test_short_forms_stay_within_their_text():
    texts = [b"the License:", b"MIT", b"", b"License: MIT", b"License: ISC"]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = licences.find(np.frombuffer(b"".join(texts), np.uint8), offsets, KNOWN)
    assert sorted((x[0], x[1] - int(offsets[x[0]]), x[2] - int(offsets[x[0]]), x[3]) for x in found) == [(3, 0, 12, "MIT"), (4, 0, 12, "ISC")]
