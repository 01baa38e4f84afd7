"""Delivery folders: several shards, equal file names and fields kept as they are."""

import gzip
import os

from starbias.sources import REVIEW_FILE_FIELDS, load_review_folders


def test_folder_tree_keeps_every_record_and_its_text(spark, scratch):
    # Made up for the test: quote marks, backslashes and outer spaces in a headline.
    headlines = {("us", "Video_Games", "a"): ['"open', " back\\slash "], ("us", "Video_Games", "b"): ["", '"open'],
                 ("uk", "Books", "a"): ['say ""']}
    for (market, category, name), texts in headlines.items():
        os.makedirs(f"{scratch}/{market}/{category}", exist_ok=True)
        with gzip.open(f"{scratch}/{market}/{category}/{name}.tsv.gz", "wt", encoding="utf-8") as f:
            f.write("\t".join(REVIEW_FILE_FIELDS) + "\n")
            for text in texts:
                f.write("\t".join(text if c == "review_headline" else "R1" for c in REVIEW_FILE_FIELDS) + "\n")
    found = load_review_folders(spark, scratch).select("market", "category", "review_headline").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("US", "Video Games", '"open'), ("US", "Video Games", " back\\slash "), ("US", "Video Games", None),
        ("US", "Video Games", '"open'), ("UK", "Books", 'say ""')], key=str)
