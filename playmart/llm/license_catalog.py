"""Lookup tables of known licenses (``license_id``, ``text``) for ``licenses.scan_licenses``."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import chain, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# SPDX ids mapped to the aliases used in notices and titles.
LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL 3.0",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL 2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL 3.0", "GPLv3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later"],
    "ISC": [],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL 3.0",
        "LGPLv3",
    ],
    "MIT": ["Expat License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
    "Zlib": [],
}

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = (
    "SPDX-License-Identifier:",
    "License:",
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)

NO_LICENSE = "LicenseRef-All-Rights-Reserved"

# Text after this marker only explains how to apply the license, and many copies omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _get_name_variants(license_id: str) -> list[str]:
    names = [license_id, f"{license_id} License", *LICENSE_NAMES[license_id]]
    return [article + name for article, name in product(("", "the ", "a "), names)]


def _iter_packaged_texts(folder: str) -> Iterator[tuple[str, str]]:
    for file in files(__package__).joinpath(folder).iterdir():
        license_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield license_id, terms
            yield license_id, terms + end_marker


def _iter_common_texts() -> Iterator[tuple[str, str]]:
    yield NO_LICENSE, "All rights reserved."
    for license_id in LICENSE_NAMES:
        for prefix, name in product(NOTICE_PREFIXES, _get_name_variants(license_id)):
            yield license_id, f"{prefix} {name}"
    packaged_texts = chain(
        _iter_packaged_texts("license_texts"), _iter_packaged_texts("license_headers")
    )
    for license_id, text in packaged_texts:
        for title in (
            "",
            f"The {license_id} License ({license_id})",
            *_get_name_variants(license_id),
        ):
            yield license_id, f"{title}\n{text}"


def load_common_licenses(spark: SparkSession) -> DataFrame:
    """Load full licenses and standard headers, with and without titles, plus one-line notices.

    An id with no file in ``license_texts`` or ``license_headers`` is matched only by its notices.
    GNU license texts do not state whether later versions apply, so they map to the ``-only`` id.
    """
    license_ids, texts = zip(*_iter_common_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<license_id>.txt`` files, such as the SPDX license list texts."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license_id"),
        col("value").alias("text"),
    )
