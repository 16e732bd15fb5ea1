"""Find licence notices: MinHash bands over text windows retrieve templates, exact containment confirms them.

Only DataFrame expressions are used. Windows are twice as long as the templates they are for and overlap by half, so a
notice always lies in one of them as a whole.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = "as published by the Free Software Foundation"

#: The notices of each licence by SPDX identifier: how texts refer to it, the header for source files, and what its full
#: text begins with. Case, punctuation and line breaks don't matter.
NOTICES = {
    "AGPL-3.0": [
        "GNU Affero General Public License version 3", f"GNU Affero General Public License {_GNU}, either version 3",
        f"GNU Affero General Public License {_GNU}, version 3", "SPDX-License-Identifier: AGPL-3.0"],
    "Apache-2.0": [
        "under the Apache License Version 2.0", "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0",
        "SPDX-License-Identifier: MIT OR Apache-2.0"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": [
        "licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International", "creativecommons.org/licenses/by/4.0",
        "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": [
        "licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International", "creativecommons.org/licenses/by-nc/4.0",
        "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": [
        "licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International", "creativecommons.org/licenses/by-sa/4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL-2.0": [
        "under the GNU General Public License version 2", "GNU General Public License Version 2, June 1991",
        f"GNU General Public License {_GNU}; either version 2", f"GNU General Public License {_GNU}; version 2", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": [
        "under the GNU General Public License version 3", "GNU General Public License Version 3, 29 June 2007",
        f"GNU General Public License {_GNU}, either version 3", f"GNU General Public License {_GNU}, version 3", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-3.0": [
        "under the GNU Lesser General Public License version 3", "GNU Lesser General Public License Version 3, 29 June 2007",
        f"GNU Lesser General Public License {_GNU}; either version 3", f"GNU Lesser General Public License {_GNU}; version 3",
        "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions",
        "SPDX-License-Identifier: MIT", "SPDX-License-Identifier: Apache-2.0 OR MIT"],
    "MPL-2.0": [
        "under the Mozilla Public License version 2.0", "Mozilla Public License Version 2.0", "subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0"],
}
_SHINGLE = 3
_WORD = r"[\p{L}\p{N}]+"


def license_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the documents that contain one of a licence's notices as a whole, and where.

    A notice is found if its words follow each other in the text. Every notice needs three words or more.
    Returns one row for each document and licence: id, license and at_word (where the first window with it begins). Null
    texts have no notice; rows that repeat an id count as one document. Other columns are ignored.

    A window with a notice shares a band with it with a probability above 1 - 1e-9: the number of bands follows from the
    shortest notice that its length is for."""
    notices = NOTICES if notices is None else notices
    listed = [(name, re.findall(r"[^\W_]+", text.lower())) for name, texts in notices.items() for text in texts]
    by_step = defaultdict(list)
    for name, words in listed:
        by_step[max(8, 1 << math.ceil(math.log2(len(words))))].append((name, words))
    known = docs.sparkSession.createDataFrame(
        [(name, words, step) for step, some in by_step.items() for name, words in some], "license string, notice array<string>, step int")
    known = known.withColumn("needed", _shingles(F.col("notice"))).withColumn("notice", _line("notice"))

    # Whoever contains a notice contains its longest word, which leaves few texts and windows to hash.
    rare = {step: sorted({max(words, key=len) for _, words in some}) for step, some in by_step.items()}
    least = {step: min((len(words) - _SHINGLE + 1) / (2 * step - _SHINGLE + 1) for _, words in some) for step, some in by_step.items()}
    bands = _of_step({step: F.lit(math.ceil(math.log(1e-9) / math.log(1 - share))) for step, share in least.items()})
    has = lambda some: reduce(lambda a, b: a | b, [F.contains("text", F.lit(word)) for word in some])
    texts = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    texts = texts.withColumn("steps", F.array_compact(F.array(*(F.when(has(some), F.lit(step)) for step, some in rare.items()))))
    texts = texts.where(F.size("steps") > 0).select("id", _words("text").alias("words"), F.explode("steps").alias("step"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.col("step"))
    windows = texts.select("id", "step", "words", F.explode(starts).alias("at"))
    windows = windows.select("id", "step", (F.col("at") - 1).alias("at_word"), F.slice("words", F.col("at"), 2 * F.col("step")).alias("words"))
    windows = windows.where(F.arrays_overlap("words", _of_step({step: F.array(*map(F.lit, some)) for step, some in rare.items()})))
    windows = windows.withColumn("shingles", _shingles(F.col("words")))

    ours = windows.where(F.size("shingles") > 0).withColumn("band", F.explode(_bands("shingles", bands)))
    theirs = known.withColumn("band", F.explode(_bands("needed", bands)))
    # The catalogue of notices is given by the caller and small.
    found = ours.join(F.broadcast(theirs), ["step", "band"]).where(F.size(F.array_except("needed", "shingles")) == 0)
    found = found.where(F.contains(_line("words"), F.col("notice")))
    return found.groupBy("id", "license").agg(F.min("at_word").alias("at_word"))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _line(words: str) -> Column:
    """The words with a space before and after each."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _of_step(values: dict[int, Column]) -> Column:
    """The value for a row's `step`."""
    return reduce(lambda rest, item: F.when(F.col("step") == item[0], item[1]).otherwise(rest), values.items(), F.lit(None))


def _shingles(words: Column) -> Column:
    """Hashes of each three words in a row."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return F.zip_with(pairs, F.slice(words, 3, n), lambda a, b: F.xxhash64(a, b))


def _bands(shingles: str, n: Column) -> Column:
    """For each band, its number with the least hash of the shingles under a function of its own."""
    return F.transform(F.sequence(F.lit(1), n), lambda band: F.struct(band.alias("n"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))).alias("least")))
