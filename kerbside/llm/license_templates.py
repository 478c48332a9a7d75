"""Default templates for licence scanning: licence names and their standard notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A passage that indicates the licence ``label``. Several templates may share a label."""

    name: str
    label: str
    text: str


# The names of four common licences. These are too short for fuzzy matching: every word must match.
BASE_PHRASES = (
    Template("gpl-name", "gpl", "GNU General Public License"),
    Template("apache-name", "apache", "Apache License"),
    Template("cc-by-name", "cc-by", "CC BY"),
    Template("mit-name", "mit", "MIT License"),
)

# More specific licence names, and excerpts from standard licence notices.
NOTICES = (
    Template("reserved", "all-rights-reserved", "All rights reserved"),
    Template("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    Template("agpl-name", "agpl", "GNU Affero General Public"),
    Template("lgpl-name", "lgpl", "GNU Lesser General Public"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template(
        "apache-2-line", "apache-2.0", "Licensed under the Apache License, Version 2.0"
    ),
    Template(
        "apache-2-disclaimer",
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "gnu-grant",
        "gnu-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
