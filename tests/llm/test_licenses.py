import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.build import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    make_numbered_docs,
    prose,
)
from wattline.llm.licenses import (
    aggregate_document_licenses,
    detect_license_paragraphs,
    train_license_model,
)
from wattline.llm.queries import license_scan

# Synthetic license notices and negative examples, worded differently from the training data.
UNSEEN_LICENSE_TEXTS = {
    "Widgetry is licensed under the MIT licence, see COPYING.": "mit",
    "// SPDX-License-Identifier: Apache-2.0": "apache",
    "Our code is released under the GNU General Public License v2.": "gpl",
    "The parser is distributed under the terms of the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Photos licensed under CC BY 4.0 by their owners.": "cc-by",
    "All articles are published under CC BY-SA 4.0.": "cc-by-sa",
    "These slides are licensed under CC BY-NC-SA 4.0.": "cc-by-nc",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Copyright 2009 Example. All rights reserved. Use of this source code is\n"
    "governed by a BSD-style license that can be found in the LICENSE file.": "bsd",
    " * Permission is hereby granted, free of charge, to any person\n * obtaining a copy of this"
    " software and associated\n * documentation files, to deal in the Software": "mit",
    "They studied at MIT before getting a pilot license.": "unknown",
    "The general public has no license to park here.": "unknown",
    "Apache is the name of several related peoples.": "unknown",
    "We reserved all the rooms.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def detect_licenses(docs, model):
    return aggregate_document_licenses(docs, detect_license_paragraphs(docs, model))


def test_classifies_unseen_texts_by_license_family(spark, model):
    docs = make_numbered_docs(
        spark, [f"{prose(1)}.\n{text}\n\n{prose(2)}" for text in UNSEEN_LICENSE_TEXTS]
    )
    assert (
        dict(
            zip(
                UNSEEN_LICENSE_TEXTS,
                collect_column_by_id(detect_licenses(docs, model), "license"),
            )
        )
        == UNSEEN_LICENSE_TEXTS
    )


def test_model_is_sparse_and_plan_has_no_python_udfs(spark, model):
    assert (model.weights == 0).mean() > 0.7
    plan = (
        detect_licenses(make_numbered_docs(spark, ["a"]), model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "MapInArrow" not in plan


def test_prediction_without_similar_template_is_unconfirmed(spark, model):
    docs = make_numbered_docs(
        spark, ["Redistribution and use in source and binary forms is a topic."]
    )
    assert collect_sorted(
        detect_license_paragraphs(docs, model), "family", "confirmed"
    ) == [("bsd", False)]
    assert collect_sorted(detect_licenses(docs, model), "license", "unconfirmed") == [
        ("unknown", 1)
    ]


def test_handles_edge_case_duplicate_and_long_documents(spark, model):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [(-1, mit), (-1, mit), (-2, f"{mit}\n{proprietary}"), (None, proprietary)]
    rows += [(-3, f"{prose(1, 100_000)} {mit}"), *enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["family", "words"], lit(0))
    )
    assert collect_sorted(detect_licenses(docs, model), "doc_id", "licenses") == [
        (None, ["proprietary"]),
        (-3, ["mit"]),
        (-2, ["mit", "proprietary"]),
        (-1, ["mit"]),
        *((n, []) for n in range(len(EDGE_CASE_TEXTS))),
    ]
    assert detect_licenses(docs.limit(0), model).isEmpty()


def test_trains_model_on_custom_license_families(spark):
    notices = [
        ("house", "Shared under the house rules of the guild."),
        ("open", "Take it all."),
    ]
    paragraphs = [(None, "The guild met."), ("open", None)]
    examples = make_df(spark, "family string, text string", paragraphs)
    model = train_license_model(spark, notices, examples)
    docs = make_numbered_docs(
        spark, ["It is shared under the house rules of the guild!", "The guild met."]
    )
    assert collect_column_by_id(detect_licenses(docs, model), "license") == [
        "house",
        "unknown",
    ]


def test_license_scan_job_matches_substring_search(spark, sample):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        [family for family, marker in markers.items() if marker in text]
        for text in texts
    ]
    assert collect_column_by_id(license_scan(spark, sample), "licenses") == expected
