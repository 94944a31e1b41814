"""Notices and whole texts of the common licence families are known."""

from __future__ import annotations

import numpy as np
import pytest

from tideline.llm import licences

TEXTS = {
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
    "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
    "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    "which is available at https://www.eclipse.org/legal/epl-2.0/",
}


@pytest.mark.parametrize("licence", [*TEXTS, "Apache-2.0", "CC0-1.0", "EPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"])
def test_licence_is_known(licence):
    data = np.frombuffer(TEXTS.get(licence, licences.NOTICES.get(licence, [""])[-1]).encode(), np.uint8)
    assert licence in {x[3] for x in licences.find(data, np.array([0, len(data)]), licences.compile_notices(licences.NOTICES))}
    assert licence in TEXTS or len(data) > 5_000
