import pytest
import regex
from pyspark.sql import functions as F

from wharf.operators import bounded, keywords
from wharf.plans import text, warehouse


def test_title_keyword_examples(spark):
    df = spark.createDataFrame([("phones are a bargain",), ("Is is go go",), ("a",), (None,)], "t string")
    stops = ["is", "are", "a"]
    got = [r[0] for r in df.select(keywords.keywords_of(F.col("t"), stops)).collect()]
    assert got == ["phones bargain", "Is go go", "", None]


def test_lexicon_example(spark):
    lex = spark.createDataFrame([("我们",), ("使用",), ("数据",), ("数据仓库",), (" 仓库",), ("",)], "word string")
    pattern = keywords.lexicon_regex(lex)
    df = spark.createDataFrame([("我们使用数据仓库",), ("abc数据def 仓库",)], "t string")
    got = [r[0] for r in df.select(keywords.keywords_of(F.col("t"), ["我们", "使用"], pattern)).collect()]
    # " 仓库" has a leading space, so it is no Han entry: 仓 and 库 stay single and are dropped
    assert got == ["数据仓库", "abc 数据 def"]


def test_tag_replaces_old_value(spark):
    df = spark.createDataFrame(
        [({"title": "go go", "title_kwds": "old"},), ({"url": "u", "title_kwds": "keep"},)], "event map<string,string>"
    )
    rows = keywords.tag_event_titles(df, []).collect()
    assert rows[0].event == {"title": "go go", "title_kwds": "go go"}
    assert rows[1].event == {"url": "u", "title_kwds": "keep"}


def brute_fmm(text, lexicon, stops):
    words = set(w for w in lexicon if regex.fullmatch(r"\p{Han}+", w))
    longest = max((len(w) for w in words), default=1)
    out = []
    for tok in regex.findall(r"[\p{L}\p{Nd}]+", text):
        for part in regex.findall(r"\p{Han}+|[^\p{Han}]+", tok):
            if not regex.fullmatch(r"\p{Han}+", part):
                out.append(part)
                continue
            i = 0
            while i < len(part):
                for n in range(min(longest, len(part) - i), 0, -1):
                    if n == 1 or part[i:i + n] in words:
                        out.append(part[i:i + n])
                        i += n
                        break
    return " ".join(t for t in out if len(t) > 1 and t not in stops)


def test_lexicon_matches_brute_force(spark, medium):
    got = warehouse.title_keywords_lexicon(spark, medium).collect()
    lexicon = [r.word for r in spark.read.parquet(f"{medium}/lexicon_words.parquet").collect()]
    stops = set(r.word for r in spark.read.parquet(f"{medium}/stop_words.parquet").collect())
    assert got
    for r in got:
        assert r.title_kwds == brute_fmm(r.title, lexicon, stops), r.title


def test_join_paths_match_inline_paths(spark, medium):
    """Word lists past the inline bound take the join paths; results must not change."""
    from wharf.operators import segmentation
    from wharf.plans import ingest

    lines = ingest.read_lines(spark, medium)
    inline = ingest.ods_events(lines, ingest.load_dimensions(spark, medium, with_lexicon=True))
    joined_dims = ingest.load_dimensions(spark, medium, with_lexicon=True, inline_limit=1)
    assert not joined_dims.inline_keywords
    joined = ingest.ods_events(lines, joined_dims)
    pick = F.col("event").getItem("title_kwds")
    a = sorted((r[0] or "") for r in inline.select(pick).collect())
    b = sorted((r[0] or "") for r in joined.select(pick).collect())
    assert a == b
    lex = spark.read.parquet(f"{medium}/lexicon_words.parquet")
    texts = spark.read.parquet(f"{medium}/articles.parquet").select("doc_id", "body")
    pattern = keywords.lexicon_regex(lex)
    regex_tokens = {r.doc_id: r.t for r in texts.select("doc_id", keywords.tokenize(F.col("body"), pattern).alias("t")).collect()}
    join_tokens = {r.doc_id: r.tokens for r in segmentation.segment_by_join(texts, lex, "doc_id", "body").collect()}
    assert join_tokens == regex_tokens


@pytest.mark.parametrize(
    "query",
    [warehouse.title_keywords, warehouse.title_keywords_lexicon, text.document_word_tokens, text.word_count,
     text.word_count_sql, text.document_keywords, text.document_summary],
)
def test_queries_do_not_depend_on_word_list_size(spark, small, monkeypatch, query):
    expected = sorted(map(tuple, query(spark, small).collect()))
    monkeypatch.setattr(bounded, "INLINE_MAX_VALUES", 1)
    assert sorted(map(tuple, query(spark, small).collect())) == expected


def test_han_numerals_end_a_token_with_any_lexicon_size(spark, monkeypatch):
    lexicon = spark.createDataFrame([("二〇",), ("数据",)], "word string")
    texts = spark.createDataFrame([(1, "二〇二六年数据")], "id long, t string")
    for limit in (100, 0):
        monkeypatch.setattr(bounded, "INLINE_MAX_VALUES", limit)
        assert keywords.tokens_of(texts, lexicon, "id", "t").first().tokens == ["二", "二", "六", "年", "数据"]
