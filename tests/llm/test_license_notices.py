"""Every license of a family gets its own label, and a plain search finds the same notices."""

import math
import random
import re

from tunestar.llm import licenses

NOTICES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["cc-by-sa"],
    "This work is licensed under a Creative Commons\nAttribution-NonCommercial-NoDerivs 3.0\nUnported License.": ["cc-by-nc-nd"],
    "This work by Ann is licensed under a Creative Commons Attribution-NonCommercial License": ["cc-by-nc"],
    "Licensed under CC BY 4.0": ["cc-by"],
    "Made by Ann. Licensed under CC BY-NC": ["cc-by-nc"],
    "Licensed under CC BY-SA 4.0, by and for all": ["cc-by-sa"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "This work is licensed under the GNU General Public License, version 2.": ["gpl-2"],
    "you can redistribute it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License": ["gpl-3"],
    "Distributed under the GNU Lesser General Public License v2.1": ["lgpl-2"],
    "under the terms of the GNU Affero General Public License version 3": ["agpl-3"],
    "Distributed under the GNU General Public License": ["gpl"],
    "All students here know which seats are reserved and what rights they have": [],
    "All rights\nreserved.": ["all-rights-reserved"],
    "The general public has a license to know about the gnu under the tree": [],
}


def labels(spark, texts):
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.notices for r in sorted(rows, key=lambda r: r.doc_id)]


def test_one_label_for_each_license(spark):
    assert labels(spark, NOTICES) == list(NOTICES.values())


def test_equals_a_search_around_every_word(spark):
    plain = [(label, notice) for label, notice in licenses.TEMPLATES if label not in ("gpl", "cc-by")]
    r = random.Random(3)
    texts = []
    for _ in range(150):
        # Notices with some words lost, moved or added, between other words.
        words = re.findall("[A-Za-z0-9]+", r.choice(plain)[1])
        for _ in range(r.randrange(4)):
            words.insert(r.randrange(len(words)), r.choice(["new", "of", "the", words.pop(r.randrange(len(words)))]))
        texts.append(" ".join(["some"] * r.randrange(9) + words + ["more"] * r.randrange(9)))
    expected = []
    for text in texts:
        words, found = re.findall("[a-z0-9]+", text.lower()), set()
        for label, notice in plain:
            template = re.findall("[a-z0-9]+", notice.lower())
            far, own = len(template), set(template)
            if any(w in own and len(set(words[max(0, i - far + 1) : i + far]) & own) >= math.ceil(0.9 * len(own)) for i, w in enumerate(words)):
                found.add(label)
        expected.append(found)
    got = [set(x) for x in labels(spark, texts)]
    # A window around a rare word is one of those around every word.
    assert all(g <= e for g, e in zip(got, expected)) and sum(g == e for g, e in zip(got, expected)) >= 0.95 * len(texts) and any(got)
