"""Default templates for detecting license names, notices and license text.

In template markup, ``[words]`` is optional and ``{name:1-8}`` is a placeholder matching any one to eight words. All
other words are mandatory. Matching ignores case and punctuation.
"""

from __future__ import annotations

from typing import NamedTuple

# Confidence by match type: the license is mentioned by name, declared to apply, or quoted.
MENTION, NOTICE, WORDING = 0.5, 0.9, 1.0


class LicenseTemplate(NamedTuple):
    """A ``markup`` pattern and the ``label`` and ``confidence`` assigned to its matches."""

    label: str
    confidence: float
    markup: str


# Name-only templates for the four most common license families.
BASE_TEMPLATES = (
    LicenseTemplate("gpl", MENTION, "GNU General Public License"),
    LicenseTemplate("apache", MENTION, "Apache License"),
    LicenseTemplate("cc-by", MENTION, "CC BY"),
    LicenseTemplate("mit", MENTION, "MIT License"),
)

# Additional license names, followed by standard notices and the grant clauses of public licenses.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("agpl", MENTION, "GNU Affero General Public License"),
    LicenseTemplate("lgpl", MENTION, "GNU Lesser General Public License"),
    LicenseTemplate("mpl", MENTION, "Mozilla Public License"),
    LicenseTemplate("cc0", MENTION, "CC0 1.0 [Universal]"),
    LicenseTemplate("cc-non-commercial", MENTION, "CC BY-NC"),
    LicenseTemplate(
        "cc-non-commercial", MENTION, "Creative Commons Attribution-NonCommercial"
    ),
    LicenseTemplate("cc-no-derivatives", MENTION, "CC BY[-NC]-ND"),
    LicenseTemplate("cc-share-alike", MENTION, "CC BY[-NC]-SA"),
    LicenseTemplate(
        "cc-share-alike",
        MENTION,
        "Creative Commons Attribution[-NonCommercial]-ShareAlike",
    ),
    LicenseTemplate(
        "all-rights-reserved", NOTICE, "[Copyright {holder:1-12}] All rights reserved"
    ),
    LicenseTemplate(
        "apache-notice",
        NOTICE,
        "under [the terms of] the Apache License[, Version {version:2-2}]",
    ),
    LicenseTemplate(
        "cc-by-notice", NOTICE, "under [the terms of] [a] [the] CC BY[-NC][-SA][-ND]"
    ),
    LicenseTemplate(
        "cc-by-notice",
        NOTICE,
        "under [the terms of] [a] [the] Creative Commons Attribution",
    ),
    LicenseTemplate(
        "gpl-notice",
        NOTICE,
        """under [the terms of] the GNU General Public License [as published by the Free Software Foundation]
        [[either] version {version:1-1}]""",
    ),
    LicenseTemplate("mit-notice", NOTICE, "under [the terms of] the MIT License"),
    LicenseTemplate(
        "mpl-notice",
        NOTICE,
        "subject to the terms of the Mozilla Public License[, v. {version:2-2}]",
    ),
    LicenseTemplate(
        "apache-2.0-text",
        WORDING,
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use {work:1-3} except in
        compliance with the License. [You may obtain a copy of the License at]""",
    ),
    LicenseTemplate(
        "bsd-text",
        WORDING,
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {bullet:0-1} Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "gpl-text",
        WORDING,
        """is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, [either] version {version:1-2}
        of the License[, or (at your option) any later version].""",
    ),
    LicenseTemplate(
        "isc-text",
        WORDING,
        """Permission to use, copy, modify, and[/or] distribute this {work:1-3} for any purpose with or without fee
        is hereby granted""",
    ),
    LicenseTemplate(
        "mit-text",
        WORDING,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of {work:1-10}, to deal in
        the {name:1-2} without restriction[, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies]""",
    ),
    LicenseTemplate(
        "unlicense-text",
        WORDING,
        "This is free and unencumbered {work:1-2} released into the public domain.",
    ),
)
