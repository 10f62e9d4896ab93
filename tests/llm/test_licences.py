"""Test the licence scanner on notices absent from its training data and on full published licence texts."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from patchloom.llm.licence_model import FAMILIES, generate_examples
from patchloom.llm.licences import scan_licences
from tests.llm.corpora import make_edge_case_rows, make_materialized_df, text

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
# These notices are synthetic test data and do not license anything in this repository.
LICENCE_BY_NOTICE = {
    "This project is distributed under the MIT licence, see the file COPYING.": "MIT",
    "Copyright 2020 Example Ltd. All rights reserved. Licensed under the Apache License, Version 2.0": "Apache",
    "This work is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "The library is made available under the GNU Lesser General Public License.": "LGPL",
    "The server is covered by the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions\n * are met:": "BSD",
    "# Permission is hereby granted, free of charge, to any person\r\n"
    "# obtaining a copy of this software and associated documentation\r\n# files.": "MIT",
    "Photos licensed under CC BY 4.0": "CC-BY",
    "Photos licensed under CC BY-NC 4.0": "CC-BY-NC",
    "Photos licensed under CC BY-SA 4.0": "CC-BY-SA",
    f"© 2021 Example Press. ALL RIGHTS RESERVED. {text(1, 300)}": "proprietary",
    "Ich fahre mit dem Zug und habe keine License.": "unknown",
    "The Apache helicopter is flown under a military license.": "unknown",
    "Licensed under the Frobnicator License.": "unknown",
    "All tables are reserved; the rights of guests are listed below.": "unknown",
    "This code is NOT licensed under the MIT License.": "unknown",
    "License: MIT": "MIT",
    "License: Apache-2.0": "Apache",
    "This project is MIT licensed.": "MIT",
    "Licensed under GPLv3.": "GPL",
    "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
    "SPDX-License-Identifier: CC-BY-4.0": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "We gave a talk about the GNU General Public License.": "unknown",
    "Permission hereby is free granted, charge of, any to obtaining person copy a of software this "
    "documentation and associated files.": "unknown",
    "The widgets may be used and passed on under the terms of the GNU Lesser\nGeneral Public License.": "LGPL",
}


def test_classifies_unseen_notices(spark, licence_model):
    rows = [
        (doc_id, f"{text(doc_id, 30)}\n\n{notice}\n\nthe end of it")
        for doc_id, notice in enumerate(LICENCE_BY_NOTICE)
    ]
    scanned_df = scan_licences(
        make_materialized_df(spark, rows + make_edge_case_rows()), licence_model
    )
    rows_by_id = {row.doc_id: row for row in scanned_df.drop("text").collect()}
    assert {
        notice: rows_by_id.pop(doc_id).license
        for doc_id, notice in enumerate(LICENCE_BY_NOTICE)
    } == LICENCE_BY_NOTICE
    assert all(
        row.license == "unknown" and row.notices == [] for row in rows_by_id.values()
    )


def test_lists_all_notices_without_python_udfs(spark, licence_model, capsys):
    docs = make_materialized_df(
        spark,
        [(1, "Released under the MIT License.\nSome prose.\nAll rights reserved.")] * 2,
    )
    scanned_df = scan_licences(docs, licence_model)
    for row in scanned_df.collect():
        assert {(notice.paragraph, notice.family) for notice in row.notices} == {
            (0, "MIT"),
            (2, "proprietary"),
        }
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_unseen_notices_are_not_in_training_data():
    assert not LICENCE_BY_NOTICE.keys() & {
        example for _, _, example in generate_examples()
    }


def test_confidence_matches_accuracy_on_fully_held_out_wordings(licence_model):
    calibration = licence_model.calibration
    assert calibration.accuracy >= 0.9 and calibration.confidence == pytest.approx(
        calibration.accuracy, abs=0.03
    )


def test_probabilities_match_reference_softmax(spark, licence_model):
    weights = {
        row.ngram: np.array(row.weights, float)
        for row in licence_model.weights.collect()
    }
    scanned_df = scan_licences(
        make_materialized_df(spark, list(enumerate(LICENCE_BY_NOTICE))), licence_model
    )
    for row in scanned_df.where("size(notices) > 0").collect():
        tokens = re.findall(
            r"cc0|[^\W\d_]+", row.text.lower().replace("licence", "license")
        )
        words = ["<", *(word for word in tokens if word != "the"), ">"]
        known_ngrams = {*words, *map(" ".join, pairwise(words))} & weights.keys()
        exp_logits = np.exp(
            sum(
                (weights[ngram] for ngram in known_ngrams),
                np.array(licence_model.intercepts),
            )
        )
        assert row.license == FAMILIES[exp_logits.argmax()]
        assert row.notices[0].probability == pytest.approx(
            exp_logits.max() / exp_logits.sum()
        )


def test_document_licence_is_family_with_most_total_evidence(spark, licence_model):
    lines = [
        "Released under the MIT License.",
        "All rights reserved.",
        *["Icons are licensed under CC BY 4.0."] * 2,
    ]
    (row,) = scan_licences(
        make_materialized_df(spark, [(1, "\n".join(lines))]), licence_model
    ).collect()
    assert row.license == "CC-BY" and [notice.paragraph for notice in row.notices] == [
        2,
        3,
        0,
        1,
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="the system keeps no licence texts"
)
def test_classifies_full_licence_texts(spark, licence_model):
    family_overrides = {
        "Artistic": "unknown",
        "GFDL": "unknown",
        "CC0": "public-domain",
    }
    rows = [
        (doc_id, path.read_text(), path.name)
        for doc_id, path in enumerate(SYSTEM_LICENCES_DIR.iterdir())
    ]
    scanned_df = scan_licences(
        make_materialized_df(spark, rows, "doc_id long, text string, name string"),
        licence_model,
    )
    stems = {name: name.partition("-")[0] for _, _, name in rows}
    expected = {name: family_overrides.get(stem, stem) for name, stem in stems.items()}
    assert dict(scanned_df.select("name", "license").collect()) == expected
