"""URL verdicts by rule and score, and byte-balanced shards against a search over every capacity."""

from ledgerlens.llm.sharding import shard_by_bytes
from ledgerlens.llm.url_filter import fit_urls, judge_urls, labelled_urls


def test_rules_and_scores(spark):
    # Made-up URLs.
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://x.org/q": ("x.org", "/q", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "https://casino-pills.example.com/en/3": ("casino-pills.example.com", "/en/3", None, "block"),
        "https://morning-library.example.com/en/3": ("morning-library.example.com", "/en/3", None, "allow"),
        "https://shop.com/fr/://x": ("shop.com", "/fr/://x", "com/fr/", "allow"),
        "no host": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, "http://x.org/q"])], "page_id long, url string, host string")
    model = fit_urls(labelled_urls(spark))
    rows = sorted(judge_urls(pages, model).collect(), key=lambda r: r.page_id)
    assert len(rows) == len(urls) + 1
    for r, (host, path, rule, verdict) in zip(rows, urls.values()):
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(pages.where("false"), model).count() == 0


def test_shards_are_the_smallest_possible(spark, odd_docs, no_docs):
    small = odd_docs.where("doc_id != 43")
    rows = shard_by_bytes(small, 4).collect()
    assert len(rows) == small.count()
    shards, of_text = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
        assert of_text.setdefault(r.text_crc32, r.shard) == r.shard
    groups = []  # sizes of equal texts in the order of shards and slots
    for _, own in sorted(shards.items()):
        own.sort(key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        for r in own:
            if groups and groups[-1][0] == r.text_crc32:
                groups[-1][1] += r.size
            else:
                groups.append([r.text_crc32, r.size])
    assert len({g[0] for g in groups}) == len(groups)

    def fits(capacity):
        used, at = 1, 0
        for _, size in groups:
            if at + size > capacity:
                used, at = used + 1, 0
            at += size
        return used <= 4

    smallest = next(c for c in range(max(g[1] for g in groups), 10**7) if fits(c))
    assert max(sum(r.size for r in own) for own in shards.values()) == smallest
    assert shard_by_bytes(no_docs, 4).count() == 0
    assert shard_by_bytes(odd_docs, 4).count() == 46
