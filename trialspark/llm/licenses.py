"""Licences of files, from their own text or from the nearest directory above.

Lines of text are compared with statements that name a licence, and licence
files as a whole with the full texts of licences too, by the cosine of their TF-IDF vectors.  How rare each term is is counted over all
files.  A text can only reach the wanted cosine if it holds one of a
template's heaviest terms, so all others are left out before any term is joined;
this loses nothing, by the Cauchy-Schwarz inequality.

Files without a licence of their own take that of the licence file in the
nearest directory at or above theirs.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialspark.functions.joins import join_hot_keys
from trialspark.llm.columns import free_names
from trialspark.session import ensure_checkpoint_dir

#: Statements by which files refer to common licences, by SPDX identifier.
TEMPLATES = {
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1", "SPDX-License-Identifier: Apache-1.1"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"],
    "MIT": ["Released under the MIT License", "SPDX-License-Identifier: MIT"],
    "MPL-1.1": ["This file is subject to the terms of the Mozilla Public License, v. 1.1", "SPDX-License-Identifier: MPL-1.1"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
_TERMS = {"SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives", "NC-SA": "NonCommercial-ShareAlike", "NC-ND": "NonCommercial-NoDerivatives"}
for _code, _name in {"BY": "Attribution", **{f"BY-{c}": f"Attribution-{n}" for c, n in _TERMS.items()}}.items():
    for _version, _reach in (("3.0", "Unported"), ("4.0", "International")):
        TEMPLATES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}",
            f"Licensed under the Creative Commons {_name} {_version} {_reach} License",
        ]
#: Cosine from which a licence file counts as a copy of a full text; different licences share much of their wording.
COPY = 0.9
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
_BREAK = r"[^a-z0-9.]+|\.(?![0-9])"


def full_texts() -> dict[str, str]:
    """Full texts of common licences, by SPDX identifier."""
    folder = resources("trialspark.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def _terms(text: str) -> Counter:
    return Counter(t for t in re.split(_BREAK, text.lower()) if t)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BREAK), lambda t: t != "")


def _rarity(files: DataFrame, text: str) -> tuple[DataFrame, float]:
    """``(term, idf)`` of every term by the number of files that hold it, and the weight of a term no file holds."""
    most = math.log(files.count() + 1) + 1
    held = files.select(F.explode(F.array_distinct(_words(F.col(text)))).alias("term")).groupBy("term").count()
    return held.select("term", (F.lit(most) - F.log(F.col("count") + 1)).alias("idf")).checkpoint(), most


def _heaviest(weights: dict[str, float], least: float) -> list[str]:
    """Fewest terms without which a text's cosine with the template stays below ``least``."""
    rest, chosen = sum(w * w for w in weights.values()), []
    bound = rest * least * least
    for term, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        if rest < bound * (1 - 1e-9):
            break
        chosen.append(term)
        rest -= weight * weight
    return chosen


def _holding(terms: set[str]) -> str:
    return rf"(?i)(?<![a-z0-9.])({'|'.join(map(re.escape, sorted(terms)))})(?![a-z0-9])"


def stated_licenses(files: DataFrame, text: str, path: str, templates: dict[str, list[str]], texts: dict[str, str], least: float) -> DataFrame:
    """``(path, license, similarity)`` of each path's texts: the full text they copy, else the closest statement."""
    counted = [(name, _terms(line), False) for name, lines in templates.items() for line in lines]
    counted += [(name, _terms(whole), True) for name, whole in texts.items()]
    ensure_checkpoint_dir(files.sparkSession)
    rarity, most = _rarity(files, text)
    vocabulary = sorted({t for _, terms, _ in counted for t in terms})
    idf = dict.fromkeys(vocabulary, most) | {r["term"]: r["idf"] for r in rarity.where(F.col("term").isin(vocabulary)).collect()}
    weighted = [(name, {t: n * idf[t] for t, n in terms.items()}, full) for name, terms, full in counted]
    stating = {t for _, weights, full in weighted if not full for t in _heaviest(weights, least)}
    copying = {t for _, weights, full in weighted if full for t in _heaviest(weights, COPY)}
    rows = [
        (i, name, full, term, weight / math.sqrt(sum(w * w for w in weights.values())))
        for i, (name, weights, full) in enumerate(weighted)
        for term, weight in weights.items()
    ]
    known = files.sparkSession.createDataFrame(rows, "template int, license string, full boolean, term string, share double")

    def marked(line: Column, whole: Column) -> Column:
        return F.when(whole, line.rlike(_holding(stating | copying))).otherwise(line.rlike(_holding(stating)))

    granting = F.coalesce(F.col(path).rlike(LICENSE_FILE), F.lit(False))
    parts = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("line"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(F.col(text).alias("line"), F.lit(True).alias("whole")))
    passages = F.when(granting, F.concat(parts, whole)).otherwise(parts)
    lines = files.where(marked(F.col(text), granting)).select(F.col(path).alias("path"), F.inline(passages))
    lines = lines.where(marked(F.col("line"), F.col("whole"))).distinct()
    terms = lines.select("path", "whole", F.xxhash64("line", "whole").alias("line"), F.explode(_words(F.col("line"))).alias("term"))
    counts = terms.groupBy("path", "whole", "line", "term").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rarity = rarity.join(counts.select("term").distinct(), "term", "left_semi")
    weights = join_hot_keys(counts, rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    length = weights.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weights.join(F.broadcast(known), "term").where("whole or not full").groupBy("path", "line", "template", "license", "full").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    scored = products.join(length, ["path", "line"]).withColumn("similarity", F.col("product") / F.col("length"))
    best = F.max(F.struct("full", "similarity", "license")).alias("best")
    found = scored.where(F.col("similarity") >= F.when(F.col("full"), COPY).otherwise(least)).groupBy("path").agg(best)
    return found.select("path", "best.license", F.least("best.similarity", F.lit(1.0)).alias("similarity"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def scan_licenses(
    files: DataFrame,
    path: str = "path",
    text: str = "text",
    templates: dict[str, list[str]] | None = None,
    texts: dict[str, str] | None = None,
    least: float = 0.7,
) -> DataFrame:
    """``files`` with ``license``, ``similarity`` and ``license_path``, the file that states it.

    A file's own statement comes first, then the licence file of the nearest
    directory.  Licence files are also recognised by the full text of a licence.  Of several equally close ones, the last identifier in
    alphabetical order counts.  All three columns are null where no licence is
    found, the path is null, or there is nothing above; columns of ``files``
    with these names are replaced.  Paths are relative, with ``/`` between
    parts.  Rows that share a path share their licence.
    """
    stated = stated_licenses(files, text, path, templates or TEMPLATES, full_texts() if texts is None else texts, least)
    granted = stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("above"))
    granted = granted.agg(F.max(F.struct("similarity", "license", "path")).alias("grant"))
    folders = files.select(_folder(F.col(path)).alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = folders.select("folder", F.explode(F.transform(depths, lambda n: F.struct(n.alias("depth"), F.concat_ws("/", F.slice(parts, 1, n)).alias("above")))).alias("up"))
    nearest = above.select("folder", "up.*").join(granted, "above").groupBy("folder").agg(F.max_by("grant", "depth").alias("_grant"))
    kept = files.drop("license", "similarity", "license_path")
    place, folder, own, grant = free_names(kept, "place", "folder", "own", "grant")
    stated = stated.select(F.col("path").alias(place), F.struct("similarity", "license", "path").alias(own))
    nearest = nearest.select(F.col("folder").alias(folder), F.col("_grant").alias(grant))
    # Rows are dealt by their paths alone, so that texts stay out of the joins unless the caller wants them back.
    joined = join_hot_keys(kept.withColumns({place: F.col(path), folder: _folder(F.col(path))}), stated, place, "left", deal_by=[place])
    joined = join_hot_keys(joined, nearest, folder, "left", deal_by=[place])
    chosen = F.coalesce(own, grant)
    found = {"license": chosen["license"], "similarity": chosen["similarity"], "license_path": chosen["path"]}
    return joined.withColumns(found).drop(place, folder, own, grant)
