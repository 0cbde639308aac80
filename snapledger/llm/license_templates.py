"""Text templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template that identifies the licence ``label``.

    An edited notice can still match as long as its ``key_phrases`` are intact. A template without
    key phrases is a licence name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of the most common licences.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Short forms that specify a version or variant, followed by the opening lines of standard notices.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License version 2",),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License version 3",),
    ),
    LicenseTemplate("cc-by-nc", "licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseTemplate("cc-by-nd", "licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    LicenseTemplate("cc-by-sa", "licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("All rights reserved",)
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "Version 2.0"),
    ),
    LicenseTemplate(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation",
        ("Lesser General Public License",),
    ),
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
