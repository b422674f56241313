"""Text templates matched by the license scanner."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches a run of digits, a-z and non-ASCII characters. Assumes A-Z have already been lowercased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template that identifies the license `label`.

    A `phrase` is too short to identify by set similarity alone, so its words must also appear consecutively, in order.
    """

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.encode().lower().decode())


BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license", phrase=True),
    LicenseTemplate("apache-2", "apache license version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "cc by nc", phrase=True),
)

# The names of common licenses, and a characteristic sentence from the standard notice of each. All GNU licenses share
# the same sentence, so it only identifies the license family.
TEMPLATES = (
    *BASE_PHRASES,
    LicenseTemplate("all-rights-reserved", "all rights reserved", phrase=True),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", phrase=True),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0", phrase=True),
    LicenseTemplate("cc-by", "CC BY 4.0", phrase=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", phrase=True),
    LicenseTemplate("cc0", "CC0 1.0", phrase=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution License", phrase=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 3.0", phrase=True),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0", phrase=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", phrase=True
    ),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", phrase=True),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            f"GNU General Public License{publisher} version {version}",
            phrase=True,
        )
        for version in (2, 3)
        for publisher in ("", " as published by the Free Software Foundation, either")
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", phrase=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", phrase=True),
    LicenseTemplate(
        "gnu",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
)
