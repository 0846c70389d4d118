"""Templates for common license notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license notice and the license's SPDX identifier."""

    license: str
    text: str


def _build_gnu_notices(
    spdx_id: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    return (
        LicenseTemplate(spdx_id, f"GNU {name} Public License, version {version}"),
        LicenseTemplate(
            spdx_id,
            f"you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            f"License as published by the Free Software Foundation, either version {version} of "
            "the License, or (at your option) any later version.",
        ),
    )


def _build_creative_commons_notices(
    code: str, name: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    return (
        LicenseTemplate(f"CC-{code}-4.0", f"CC {code} 4.0"),
        LicenseTemplate(f"CC-{code}-4.0", f"Creative Commons {name} 4.0 International"),
    )


# Short license declarations and excerpts from standard license headers.
COMMON_NOTICES = (
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    LicenseTemplate("Apache-2.0", "the Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    LicenseTemplate(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate("MIT", "the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    *_build_creative_commons_notices("BY", "Attribution"),
    *_build_creative_commons_notices("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_notices("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    *_build_gnu_notices("AGPL-3.0", "Affero General", "3"),
    *_build_gnu_notices("GPL-2.0", "General", "2"),
    *_build_gnu_notices("GPL-3.0", "General", "3"),
    *_build_gnu_notices("LGPL-2.1", "Lesser General", "2.1"),
    *_build_gnu_notices("LGPL-3.0", "Lesser General", "3"),
)
