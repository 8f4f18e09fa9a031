import pandas as pd

from conclave.llm.cli import main
from tests.llm.samples import generate_words


def test_jobs_chain_via_output_directories(tmp_path, capsys):
    # The password is a dummy value.
    good_text = " ".join(generate_words(0, 50)) + " password="
    pd.DataFrame(
        {"doc_id": [1, 2], "text": [good_text + "swordfish", "too short"]}
    ).to_parquet(tmp_path / "raw")
    main(["measure", f"{tmp_path}/raw", f"{tmp_path}/ledger"])
    main(["keep-good", f"{tmp_path}/raw", f"{tmp_path}/good", "--policy", "base-1"])
    main(["redact", f"{tmp_path}/good", f"{tmp_path}/safe"])
    assert (
        "too_few_words" in capsys.readouterr().out
        and len(pd.read_parquet(tmp_path / "ledger")) == 2
    )
    assert pd.read_parquet(tmp_path / "safe").text.tolist() == [good_text + "[SECRET]"]


def test_downstream_jobs_reuse_saved_model_and_centroids(tmp_path):
    # The repetitive text is synthetic.
    data = {
        "doc_id": [1, 2],
        "text": ["no " * 40, "yes no"],
        "vec_id": [1, 2],
        "embedding": [[0.0], [5.0]],
    }
    pd.DataFrame(data).to_parquet(raw_path := f"{tmp_path}/raw")
    main(["remove-repeats", raw_path, f"{tmp_path}/short"])
    main(
        [
            "train-model",
            f"{tmp_path}/short",
            f"{tmp_path}/model",
            "--training",
            "doc_id = 1",
            "--order",
            "1",
        ]
    )
    main(
        [
            "score",
            f"{tmp_path}/short",
            f"{tmp_path}/scores",
            "--model",
            f"{tmp_path}/model",
        ]
    )
    scores = pd.read_parquet(tmp_path / "scores").sort_values("doc_id")
    assert scores.n_tokens.tolist() == [2, 3] and scores.n_known.tolist() == [2, 2]

    pd.DataFrame({"cluster": [0, 1], "centroid": [[300], [0]]}).to_parquet(
        centroids_path := f"{tmp_path}/centroids"
    )
    main(
        [
            "assign-clusters",
            raw_path,
            f"{tmp_path}/members",
            "--centroids",
            centroids_path,
            "--dimensions",
            "1",
        ]
    )
    assert pd.read_parquet(tmp_path / "members").sort_values(
        "vec_id"
    ).cluster.tolist() == [1, 0]
