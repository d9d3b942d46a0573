"""Columns that the corpus jobs derive from their operators.  The texts are made up."""

from __future__ import annotations

import hashlib
import os

from tokenizers import Tokenizer

from crawlframe.llm import jobs

TEXTS = {
    1: "Released under the MIT License.", 2: "See the Apache license and the MIT LICENSE", 3: "Licensed under CC BY-NC 4.0.", 4: None,
    5: "RELEASED under the mit license.", 6: "no notice here",
}


def test_digests_and_labels(spark, tmp_path):
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    root, sha = str(tmp_path), lambda data: hashlib.sha256(data).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in jobs.licensed_documents(spark, root).collect()}
    assert found == {
        1: (5, 1, 3, 3, "mit", "mit", 1.0), 2: (8, 2, 2, 6, "apache,mit", "apache,mit", 1.0), 3: (7, 0, None, None, "", "cc-by-nc", 1.0),
        4: (0, 0, None, None, "", "", 0.0), 5: (5, 1, 3, 3, "mit", "mit", 1.0), 6: (3, 0, None, None, "", "", 0.0),
    }
    copies = {r.doc_id: (r.keep_id, r.text_sha256) for r in jobs.exact_copies(spark, root).collect()}
    assert copies[1] == copies[5] == (5, sha(b"released under the mit license.")) and copies[4] == (4, sha(b""))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in jobs.token_digests(spark, root).collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        packed = b"".join(k.to_bytes(4, "little") for k in ids)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(packed), sha(tokenizer.decode(ids, skip_special_tokens=False).encode()))
    aligned = {r.doc_id: r for r in jobs.aligned_tokens(spark, root).collect()}
    assert aligned[4].groups_sha256 == "" and len(aligned[1].groups_sha256) == 64 and "groups" not in aligned[1].asDict()
