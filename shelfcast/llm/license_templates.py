"""Templates and phrases used for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text to match. Templates in a ``family`` are similar, so only the best match counts."""

    label: str
    family: str
    text: str


# Phrases that explicitly name a licence, mapped to its label.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard one-line notices of common public licences, and distinctive sentences from their texts.
LICENSE_TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate("apache", "apache", "under the Apache License"),
    LicenseTemplate("apache", "apache", "Apache License, Version 2.0"),
    LicenseTemplate("apache", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("gpl", "gnu", "GNU General Public License"),
    LicenseTemplate("gpl", "gnu", "under the GNU GPL"),
    LicenseTemplate("gpl", "gnu", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "gnu", "GNU Lesser General Public License"),
    LicenseTemplate("lgpl", "gnu", "SPDX-License-Identifier: LGPL"),
    LicenseTemplate("agpl", "gnu", "GNU Affero General Public License"),
    LicenseTemplate("agpl", "gnu", "SPDX-License-Identifier: AGPL"),
    LicenseTemplate("gfdl", "gfdl", "GNU Free Documentation License"),
    LicenseTemplate("bsd", "bsd", "under the BSD License"),
    LicenseTemplate("bsd", "bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
        " fee is hereby granted",
    ),
    LicenseTemplate("mpl", "mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "epl", "Eclipse Public License"),
    LicenseTemplate(
        "boost", "boost", "Distributed under the Boost Software License, Version 1.0"
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "cc", "CC BY 4.0"),
    LicenseTemplate(
        "cc-by", "cc", "Creative Commons Attribution 4.0 International License"
    ),
    LicenseTemplate("cc-by-sa", "cc", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "cc", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "cc", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "cc", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-nc", "cc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "cc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)
