"""Notice templates for detecting common public licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the label assigned to matching texts.

    If ``key_phrases`` is set, the notice is fuzzy-matched, but those phrases must appear verbatim.
    Otherwise, the whole text is the key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Licence names and SPDX tags.
NAMES = (
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    Template("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening sentences of standard licence texts and file headers.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        ("Apache License", "2.0", "in compliance with"),
    ),
    *(
        Template(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation, "
            f"either version {version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*BASE_PHRASES, *NAMES, *NOTICES)
