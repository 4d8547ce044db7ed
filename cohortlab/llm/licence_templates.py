"""Default templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Licence text to match and its ``label``. Without ``key_phrases``, every word is required."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Unversioned names of the three most common licences.
LICENCE_NAMES = (
    LicenceTemplate("mit", "MIT License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("gpl", "General Public License"),
)

# Short names and the opening words of standard notices, taken from the published licence texts.
LICENCE_NOTICES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("General Public License", "2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("General Public License", "3"),
    ),
    LicenceTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenceTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "hereby granted"),
    ),
    LicenceTemplate("mpl", "Mozilla Public License"),
    LicenceTemplate(
        "mpl-2.0", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    LicenceTemplate("epl", "Eclipse Public License"),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenceTemplate("cc-by", "CC BY 4.0"),
    LicenceTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenceTemplate("cc-by-nc-sa", "CC BY-NC-SA"),
    LicenceTemplate(
        "cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"
    ),
    LicenceTemplate("cc-by-nc-nd", "CC BY-NC-ND"),
    LicenceTemplate(
        "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"
    ),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
)

# The name and version of each GNU licence, and the two formats used in file headers.
_GNU_LICENCES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}
_GNU_WORDINGS = (
    "{} as published by the Free Software Foundation, either {}",
    "{} as published by the Free Software Foundation, {}",
)
GNU_HEADERS = tuple(
    LicenceTemplate(label, header_format.format(*name_and_version), name_and_version)
    for label, name_and_version in _GNU_LICENCES.items()
    for header_format in _GNU_WORDINGS
)

# Maps common SPDX licence identifiers, or identifier prefixes, to labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3.0",
    "AGPL-3.0": "agpl-3.0",
    "BSD": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2.0",
    "EPL": "epl",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0",
}
SPDX_TAGS = tuple(
    LicenceTemplate(label, f"SPDX-License-Identifier: {identifier}")
    for identifier, label in _SPDX_LABELS.items()
)

TEMPLATES = LICENCE_NAMES + LICENCE_NOTICES + GNU_HEADERS + SPDX_TAGS
