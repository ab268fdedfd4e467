"""Licence notice definitions used by the licence scanner."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice's standard wording and the key phrases that must appear verbatim in a text.

    A notice without key phrases is treated as a name and must match in full.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Names that identify a licence family wherever they occur.
FAMILY_NAMES = (
    Notice("cc-by", "CC BY"),
    Notice("gpl", "General Public License"),
    Notice("reserved", "All rights reserved"),
)

# Standard notices for specific licences, and the opening words of some licence texts.
LICENSE_NOTICES = (
    Notice(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Notice(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Notice("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("cc-by", "Creative Commons Attribution"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Notice(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Notice(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Notice("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    Notice(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Notice(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Notice("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Notice("mit", "under the MIT License", ("MIT License",)),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("is hereby granted, free of charge", "associated documentation"),
    ),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

NOTICES = FAMILY_NAMES + LICENSE_NOTICES
