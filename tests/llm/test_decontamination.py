from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from conclave.llm import decontamination
from conclave.llm.latent import PASSAGE_WORDS, Strides, compute_idf, randomized_svd
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import by_id, documents, make_edge_case_texts, generate_words

BENCHMARK_ITEMS = {
    item: generate_words(1000 + item, 15 + item % 60) for item in range(300)
} | {300: generate_words(5, 400)}
QUESTION = [f"q{word}" for word in generate_words(6, 20)]
ANSWER = "forty two zebras"


def benchmark(rows):
    return create_small_dataframe(
        "item_id long, text string, answer string", rows
    ).coalesce(2)


def embed_in_random_text(seed, words):
    return " ".join(
        generate_words(seed, seed % 70) + words + generate_words(seed + 5000, seed % 45)
    )


def perturb_words(words):
    """Replace every fifth word and insert a word after every seventh."""
    return [
        ("other" if i % 5 == 4 else word) + " indeed" * (i % 7 == 6)
        for i, word in enumerate(words)
    ]


def test_detects_copies_and_paraphrases_without_false_positives():
    paraphrase = [
        word if i % 5 in (0, 1, 3) and i else "other" for i, word in enumerate(QUESTION)
    ]
    texts = {
        item: embed_in_random_text(item, words)
        for item, words in BENCHMARK_ITEMS.items()
    }
    texts |= {
        1000 + item: embed_in_random_text(item, perturb_words(BENCHMARK_ITEMS[item]))
        for item in range(5, 300, 6)
    }
    texts |= {
        2001: "“" + "!!\n".join(BENCHMARK_ITEMS[1]).upper() + "”",
        2300: embed_in_random_text(3, BENCHMARK_ITEMS[300][100:160]),
    }
    texts |= {
        2301: embed_in_random_text(9, [*paraphrase, "so:", ANSWER.title()]),
        2002: embed_in_random_text(4, generate_words(7, 15_000) + BENCHMARK_ITEMS[2]),
    }
    clean = {
        5000 + seed: " ".join(generate_words(seed, 300)) for seed in range(200)
    } | make_edge_case_texts()
    clean |= {
        6000: embed_in_random_text(9, paraphrase),
        6001: embed_in_random_text(9, [ANSWER]),
        6002: embed_in_random_text(9, BENCHMARK_ITEMS[40][::-1]),
    }
    clean |= {
        6003: embed_in_random_text(9, BENCHMARK_ITEMS[41][:6]),
        6004: " ".join(BENCHMARK_ITEMS[3][:8]),
        6005: " ".join(BENCHMARK_ITEMS[3][8:16]),
    }
    items = [
        (item, " ".join(words), None) for item, words in BENCHMARK_ITEMS.items()
    ] + [(301, " ".join(QUESTION), ANSWER)]
    items += [
        items[0],
        (302, None, None),
        (303, "ka lo", "mi"),
        (None, clean[5000], None),
    ]

    config = decontamination.SearchConfig(shelf_passages=400, scan_bytes=1)
    matches = by_id(
        decontamination.find_matches(documents(texts | clean), benchmark(items), config)
    )
    assert {doc_id: row["item_id"] for doc_id, row in matches.items()} == {
        doc_id: doc_id % 1000 for doc_id in texts
    }
    assert all(matches[item]["overlap"] == 1 for item in BENCHMARK_ITEMS)
    assert matches[2301]["answer_found"] and matches[2301]["overlap"] < config.overlap


def test_detects_excerpts_at_any_offset_in_an_item():
    item = generate_words(77, 59)
    excerpts = [
        item[start : start + length]
        for length in (13, 20, 34)
        for start in range(60 - length)
    ]
    texts = {
        doc_id: embed_in_random_text(100 + doc_id, words)
        for doc_id, words in enumerate([*excerpts, perturb_words(item[13:47])])
    }
    clean = {
        1000: embed_in_random_text(1, item[24:36]),
        1001: " ".join(item[20:30]),
        1002: " ".join(item[30:40]),
    }
    benchmark_df = benchmark(
        [(0, " ".join(item), None), (1, " ".join(generate_words(78, 9) + item), None)]
    )
    matches = decontamination.find_matches(
        documents(texts | clean), benchmark_df
    ).collect()
    assert {row[:2] for row in matches} == {
        (doc_id, item_id) for doc_id in texts for item_id in (0, 1)
    }


def test_ngram_lookup_ignores_common_phrases_and_needs_no_latent_candidates():
    common_phrase = "it is not as if he had been to all of them at".split()
    item = generate_words(79, 25) + common_phrase + generate_words(80, 26)
    texts = {
        seed: embed_in_random_text(seed, common_phrase) for seed in range(100, 200)
    } | {0: embed_in_random_text(3, item[45:58])}
    config = decontamination.SearchConfig(rank=1, candidate_cosine=100)
    matches_df = decontamination.find_matches(
        documents(texts), benchmark([(0, " ".join(item), None)]), config
    )
    assert [(row.doc_id, row.route) for row in matches_df.collect()] == [(0, "lookup")]


def test_short_items_and_scripts_without_spaces():
    # Synthetic questions in Chinese and Thai.
    chinese = "小明有十二个苹果，他给了小红五个。后来他又买了三个梨。请问他现在一共有多少个水果？"
    thai = "สมชายมีมะม่วงสิบสองลูกเขาให้น้องสาวไปห้าลูกแล้วซื้อมาเพิ่มอีกสามลูกตอนนี้เขามีมะม่วงกี่ลูก"
    items = [chinese, thai, "Define quantum zebra tunnelling.", "Ka lo?", "蜀道难行"]
    texts = {
        0: f"今天的作业如下：{chinese}明天交。",
        1000: chinese.replace("小红", "妹妹").replace("，", ","),
    }
    texts |= {
        1: f"การบ้านวันนี้{thai}ส่งพรุ่งนี้",
        2: embed_in_random_text(31, ["define", "QUANTUM zebra,", "tunnelling"]),
    }
    texts |= {3: "ka lo", 4: "人们常说蜀道难行，果然如此。"}
    clean = {
        5000 + seed: embed_in_random_text(seed, ["ka", "lo"]) for seed in range(1, 40)
    }
    clean |= {
        6000: "他现在有一个问题，请问小明买了多少书？",
        6001: "วันนี้เขาไปซื้อมะม่วงที่ตลาดกับน้องสาว",
    }
    clean |= {
        6002: embed_in_random_text(
            7, ["define", "the", "quantum", "zebra", "tunnelling"]
        )
    }
    items = benchmark([(*item, None) for item in enumerate(items)])
    matches_df = decontamination.find_matches(documents(texts | clean), items)
    assert {row[:2] for row in matches_df.collect()} == {
        (doc_id, doc_id % 1000) for doc_id in texts
    }


def test_recall_against_brute_force_and_single_scan_for_ten_shards(monkeypatch):
    rng = np.random.default_rng(0)
    items = {item: BENCHMARK_ITEMS[item] for item in range(60)}
    perturbed = (
        [word if rng.random() > i / 400 else "other" for word in items[i % 60]]
        for i in range(180)
    )
    texts = {i: embed_in_random_text(i, words) for i, words in enumerate(perturbed)}
    docs_df = documents(texts)
    benchmark_df = benchmark(
        [(item, " ".join(words), None) for item, words in items.items()]
    )
    passages_df = decontamination._split_passages(
        benchmark_df, decontamination.SearchConfig.run_words
    )
    config = decontamination.SearchConfig(shelf_passages=passages_df.count() // 10)
    scans = []
    original_map_partitions = decontamination.map_partitions
    monkeypatch.setattr(
        decontamination,
        "map_partitions",
        lambda *args: scans.append(1) or original_map_partitions(*args),
    )
    matches = {
        row[:2]
        for row in decontamination.find_matches(docs_df, benchmark_df, config).collect()
    }

    shard = decontamination.Shelf.of(
        passages_df, compute_idf(docs_df.select("text")), config
    )
    strides = Strides.of(pa.array(texts.values()))
    rows = np.flatnonzero(strides.words.any(axis=1))
    expected = set()
    for passage, item in enumerate(shard.items):
        common_words, overlaps = shard.overlaps(
            strides, rows, np.full(len(rows), passage)
        )
        is_match = (overlaps >= config.overlap) & (common_words >= config.common_words)
        expected |= {(i, item) for i in strides.text_of_row[rows[is_match]]}
    assert (
        len(scans) == 1
        and len(expected) > 120
        and len(matches & expected) >= 0.97 * len(expected)
    )


def test_rows_are_flagged_or_dropped_by_id():
    contaminated = embed_in_random_text(1, BENCHMARK_ITEMS[0])
    clean = embed_in_random_text(2, [])
    docs_df = documents(
        [
            (1, contaminated),
            (1, contaminated),
            (2, clean),
            (2, clean),
            (3, None),
            (None, contaminated),
        ]
    )
    benchmark_df = benchmark([(0, " ".join(BENCHMARK_ITEMS[0]), None)]).drop("answer")
    flags = (
        decontamination.flag_contaminated(docs_df, benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:3] for row in flags] == [
        (None, None, 0),
        *[(1, True, 1)] * 2,
        *[(2, False, 0)] * 2,
        (3, False, 0),
    ]
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.collect()[2:5]
    )


def test_empty_tables():
    assert (
        decontamination.drop_contaminated(documents({1: "text"}), benchmark([])).count()
        == 1
    )
    assert (
        decontamination.flag_contaminated(
            documents([]), benchmark([(0, " ".join(BENCHMARK_ITEMS[0]), "")])
        ).count()
        == 0
    )


def test_randomized_svd_matches_exact_svd():
    rng = np.random.default_rng(0)
    columns = rng.zipf(1.3, (200, PASSAGE_WORDS)) % 150
    values = rng.random(columns.shape)
    dense = np.zeros((200, 150))
    np.add.at(dense, (np.arange(200)[:, None], columns), values)
    matrix_df = create_small_dataframe(
        "columns array<long>, values array<double>", zip(columns, values)
    ).coalesce(3)
    singular_values, vectors = randomized_svd(matrix_df, 150, rank=5, power_steps=3)
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert singular_values == pytest.approx(exact_values[:5], rel=1e-2)
    assert np.abs(exact_vectors[:5] @ vectors).diagonal() == pytest.approx(1, abs=2e-2)


letters = strategies.lists(strategies.integers(1, 4), min_size=1, max_size=9)


@given(letters, letters)
def test_weighted_lcs_matches_recursive_reference(passage, region):
    @cache
    def lcs_score(i, j):
        if i == len(passage) or j == len(region):
            return 0
        return max(
            lcs_score(i + 1, j),
            lcs_score(i, j + 1),
            (passage[i] == region[j]) * (passage[i] + lcs_score(i + 1, j + 1)),
        )

    words = np.array([passage])
    assert decontamination.weighted_lcs_scores(words, words, np.array([region])) == [
        lcs_score(0, 0)
    ]
