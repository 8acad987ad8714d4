"""Tests for word attention and label agreement against the token-by-token reference network."""

from collections import Counter

import numpy as np
import pytest

from postlytics.functions.labels import CLASSES
from postlytics.models.audits import attention_by_word
from postlytics.operators.vocabulary import Vocabulary
from postlytics.plans import models
from postlytics.plans.shared_sql import KNOWN_CLASSES, USABLE_POSTS
from postlytics.sources.tables import read_table
from tests.plain_network import ReferenceNetwork
from tests.support import open_tables


def usable_posts(data_dir: str) -> list[tuple]:
    sql = f"""WITH {USABLE_POSTS}, {KNOWN_CLASSES}
        SELECT cleaned_text, coalesce(lang, 'und'), sentiment_label
        FROM usable LEFT JOIN known USING (id_str)"""
    return open_tables(data_dir).sql(sql).fetchall()


def test_agreement_counts_labeled_posts_per_language(spark, tiny_dir):
    network = ReferenceNetwork(tiny_dir)
    labeled_counts = Counter()
    match_counts = Counter()
    for text, lang, label in usable_posts(tiny_dir):
        if label:
            labeled_counts[lang] += 1
            match_counts[lang] += label == CLASSES[network.probabilities(text).argmax()]
    expected = {
        (lang, n, match_counts[lang], match_counts[lang] / n)
        for lang, n in labeled_counts.items()
    }
    assert set(models.model_label_agreement(spark, tiny_dir).collect()) == expected
