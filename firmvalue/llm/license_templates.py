"""Default templates for license detection: the names and standard notices of common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and its ``label``. A match must contain all ``key_phrases``, or the full ``text`` if none are set."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licenses, matched anywhere in a text.
COMMON_NAMES = (
    LicenseTemplate("mit name", "mit", "MIT License"),
    LicenseTemplate("apache name", "apache", "Apache License"),
    LicenseTemplate("gpl name", "gpl", "General Public License"),
)

# Other names and identifiers that are too short for fuzzy matching.
OTHER_NAMES = (
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("mpl name", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl name", "epl", "Eclipse Public License"),
    LicenseTemplate("bsd name", "bsd", "BSD License"),
    LicenseTemplate("cc-by mark", "cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by name", "cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa mark", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    LicenseTemplate("cc-by-nc mark", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("cc-by-nd mark", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc0 mark", "cc0", "CC0 1.0"),
    LicenseTemplate("reservation", "all-rights-reserved", "All rights reserved"),
    LicenseTemplate("mit tag", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache tag", "apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl tag", "gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd tag", "bsd", "SPDX-License-Identifier: BSD"),
)

# The opening sentences of the notices that these licenses ask their users to include.
NOTICES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "gpl 2 notice",
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl 3 notice",
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "gpl 3 statement",
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
