"""Ready-made jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``corpus_files``, ``request_log``, ``case_files``, ``ner_annotations``,
``gazetteer``, ``search_requests``, each as ``<name>.parquet``) and returns
a DataFrame over the whole tables. Jobs that keep state or write outputs put
them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators import cases, entities, logs, ngrams, phrases, related, search, spelling, tagger
from scriptorium.operators import next_words as prediction
from scriptorium.operators import peak_hours
from scriptorium.plans import case_job, log_job, ngram_job, postings_job
from scriptorium.session import fresh_work_dir, read_table, written

# The split date of the incremental jobs: files before it form the first run.
UPDATE_SPLIT = dt.datetime(2026, 3, 1)


# ---------------------------------------------------------------- n-grams


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.corpus_lines(read_table(spark, tables, "corpus_files", "file_id"))


def corpus_lines(spark: SparkSession, tables: str) -> DataFrame:
    return _lines(spark, tables)


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.line_tokens(_lines(spark, tables))


def ngram_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.ngram_occurrences(_lines(spark, tables), 2)


def ngram_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.ngram_counts(_lines(spark, tables), 2)


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.word_counts(_lines(spark, tables))


def ngram_docs(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.ngram_docs(_lines(spark, tables), 2)


def ngram_doc_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.ngram_doc_frequency(_lines(spark, tables), 2)


def doc_ngram_counts(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.doc_ngram_counts(_lines(spark, tables), 2)


def top_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.top_ngrams(_lines(spark, tables), 2, 100)


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.frequent_phrases(_lines(spark, tables), 10)


def word_collocations(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.word_collocations(_lines(spark, tables))


def next_words(spark: SparkSession, tables: str) -> DataFrame:
    """The three likeliest words after each word of the corpus."""
    return prediction.next_words(ngrams.word_pairs(_lines(spark, tables)))


def approx_ngram_doc_count(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.approx_ngram_doc_count(_lines(spark, tables), 2)


def approx_top_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.approx_top_ngrams(_lines(spark, tables), 2, 100)


def _run_index(spark: SparkSession, tables: str, n: int, min_count: int, label: str) -> tuple[DataFrame, str]:
    work = fresh_work_dir(spark, label)
    index = ngram_job.run_ngram_index(
        spark,
        read_table(spark, tables, "corpus_files", "file_id"),
        f"{work}/text",
        n=n,
        min_count=min_count,
        table_path=f"{work}/table",
    )
    return index, f"{work}/text"


def ngram_index(spark: SparkSession, tables: str) -> DataFrame:
    """Bigrams occurring at least three times, with their sorted documents; writes the text index."""
    return _run_index(spark, tables, 2, 3, "ngram-index")[0]


def unigram_index(spark: SparkSession, tables: str) -> DataFrame:
    """Single tokens occurring at least four times, with their sorted documents; writes the text index."""
    return _run_index(spark, tables, 1, 4, "unigram-index")[0]


def ngram_index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the written bigram text index, read back."""
    text = _run_index(spark, tables, 2, 3, "ngram-index-lines")[1]
    return spark.read.text(text).select(F.col("value").alias("line"))


def ngram_index_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Build the bigram state from files added before the split, then merge the rest in."""
    files = read_table(spark, tables, "corpus_files", "file_id")
    work = fresh_work_dir(spark, "ngram-index")
    first = files.where(F.col("added_at") < F.lit(UPDATE_SPLIT))
    later = files.where(F.col("added_at") >= F.lit(UPDATE_SPLIT))
    ngram_job.ngram_state(ngrams.corpus_lines(first), 2).write.parquet(f"{work}/state-1")
    return ngram_job.update_ngram_index(
        spark, f"{work}/state-1", later, f"{work}/state-2", n=2, min_count=3,
        index_output_path=f"{work}/index-2",
    )


# ---------------------------------------------------------------- logs


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "request_log", "log_id")


def _run_stats(spark: SparkSession, tables: str, label: str) -> tuple[DataFrame, str]:
    work = fresh_work_dir(spark, label)
    stats = log_job.run_payload_stats(
        spark,
        _log(spark, tables),
        f"{work}/text",
        quarantine_path=f"{work}/quarantine",
        table_path=f"{work}/table",
    )
    return stats, f"{work}/text"


def payload_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The log job: quarantines bad lines, writes the statistics as a table and one text file."""
    return _run_stats(spark, tables, "payload-stats")[0]


def payload_stats_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of the written statistics text file, read back."""
    text = _run_stats(spark, tables, "payload-stats-lines")[1]
    return spark.read.text(text).select(F.col("value").alias("line"))


def log_records(spark: SparkSession, tables: str) -> DataFrame:
    return logs.log_records(_log(spark, tables))


def invalid_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    return logs.invalid_log_lines(_log(spark, tables))


def payload_summary(spark: SparkSession, tables: str) -> DataFrame:
    return logs.payload_summary(_log(spark, tables))


def payload_stats_dedup(spark: SparkSession, tables: str) -> DataFrame:
    return logs.payload_stats_dedup(_log(spark, tables))


def endpoint_payload_stats(spark: SparkSession, tables: str) -> DataFrame:
    return logs.endpoint_payload_stats(_log(spark, tables))


def payload_outliers(spark: SparkSession, tables: str) -> DataFrame:
    return logs.payload_outliers(_log(spark, tables))


def peak_hour_traffic(spark: SparkSession, tables: str) -> DataFrame:
    """The sixty minutes in which each base URL sent the most bytes."""
    return peak_hours.peak_hour_traffic(_log(spark, tables))


def payload_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return logs.payload_quantiles(_log(spark, tables))


def top_base_urls(spark: SparkSession, tables: str) -> DataFrame:
    return logs.top_base_urls(_log(spark, tables), 20)


def log_validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    return logs.log_validation_summary(_log(spark, tables))


def dedup_request_log(spark: SparkSession, tables: str) -> DataFrame:
    """Write the deduplicated log as a table and return it."""
    path = f"{fresh_work_dir(spark, 'request-log-dedup')}/request_log"
    logs.dedup_log(_log(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cases


def _case_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "case_files", "file_id")


def _winners(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return cases.winning_cases(cases.parse_case_files(_case_files(spark, tables)), *columns)


def _stored_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """Case sentences, written first so that steps which read them twice don't parse the files again."""
    winners = _winners(spark, tables, "sentences_raw", "sentence_ids")
    return written(cases.case_sentences(winners), "case-sentences")


def _annotations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ner_annotations", "file_id")


def read_cases(spark: SparkSession, tables: str) -> DataFrame:
    return cases.read_cases(_case_files(spark, tables))


def invalid_case_files(spark: SparkSession, tables: str) -> DataFrame:
    return cases.invalid_case_files(_case_files(spark, tables))


def latest_case_files(spark: SparkSession, tables: str) -> DataFrame:
    return cases.latest_case_files(_case_files(spark, tables))


def case_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """What each version of a case changed in the one before."""
    return cases.case_revisions(_case_files(spark, tables))


def case_header(spark: SparkSession, tables: str) -> DataFrame:
    return cases.case_header(_winners(spark, tables, "name", "url"))


def case_catchphrase(spark: SparkSession, tables: str) -> DataFrame:
    return cases.case_catchphrase(_winners(spark, tables, "catchphrases"))


def case_sentences(spark: SparkSession, tables: str) -> DataFrame:
    return cases.case_sentences(_winners(spark, tables, "sentences_raw", "sentence_ids"))


def gazetteer_tags(spark: SparkSession, tables: str) -> DataFrame:
    return entities.tag_with_gazetteer(_stored_sentences(spark, tables), read_table(spark, tables, "gazetteer"))


def _reply_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return entities.annotation_tokens(_annotations(spark, tables))


def annotation_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Reply tokens; null or unparsable replies are written to a quarantine table first."""
    annotations = _annotations(spark, tables)
    quarantine = f"{fresh_work_dir(spark, 'bad-replies')}/bad_replies"
    entities.invalid_replies(annotations).write.parquet(quarantine)
    return entities.annotation_tokens(annotations)


def annotation_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    return entities.annotation_label_counts(_reply_tokens(spark, tables))


def gazetteer_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Names that stored replies mark in the cases but the dictionary lacks."""
    gazetteer = read_table(spark, tables, "gazetteer")
    return entities.gazetteer_candidates(_winners(spark, tables, "file_id"), _annotations(spark, tables), gazetteer)


def entity_sets(spark: SparkSession, tables: str) -> DataFrame:
    return entities.entity_sets_from_annotations(_winners(spark, tables, "file_id"), _reply_tokens(spark, tables))


def entity_sets_label_map(spark: SparkSession, tables: str) -> DataFrame:
    return entities.entity_sets_from_annotations(
        _winners(spark, tables, "file_id"), _reply_tokens(spark, tables), entities.location_label_map()
    )


def _annotated_index(spark: SparkSession, tables: str) -> case_job.CaseIndexOutput:
    return case_job.run_case_index(
        spark,
        _case_files(spark, tables),
        fresh_work_dir(spark, "case-index"),
        annotations=_annotations(spark, tables),
    )


def case_json(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON documents the case job writes, one per case, read back with their ids."""
    docs = _annotated_index(spark, tables).json
    return docs.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


def entity_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return entities.entity_frequency(written(entity_sets(spark, tables), "entity-sets"))


def entity_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    return entities.entity_cooccurrence(written(entity_sets(spark, tables), "entity-sets"), 2)


def related_cases(spark: SparkSession, tables: str) -> DataFrame:
    """The ten cases most related to each case by the entities both name."""
    return related.related_cases(written(entity_sets(spark, tables), "entity-sets"))


def case_index_from_annotations(spark: SparkSession, tables: str) -> DataFrame:
    """The whole job with stored replies; writes records, JSON and postings."""
    return _annotated_index(spark, tables).records


def case_index(spark: SparkSession, tables: str) -> DataFrame:
    """The whole job with the dictionary tagger; writes records, JSON and postings."""
    out = case_job.run_case_index(
        spark,
        _case_files(spark, tables),
        fresh_work_dir(spark, "case-index-gazetteer"),
        gazetteer=read_table(spark, tables, "gazetteer"),
    )
    return out.records


def _first_and_update(spark: SparkSession, tables: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Records of the files modified before the split, and of the later ones; each file is parsed once."""
    cases.parse_case_files(_case_files(spark, tables)).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    annotations = _annotations(spark, tables)
    early = F.col("modified_at") < F.lit(UPDATE_SPLIT)
    first = case_job.build_case_records(parsed.where(early), annotations=annotations)
    update = case_job.build_case_records(parsed.where(~early), annotations=annotations)
    return case_job.write_records(first, f"{work}/records-1"), case_job.write_records(update, f"{work}/update")


def case_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Index files modified before the split, then upsert the later files as one batch."""
    work = fresh_work_dir(spark, "case-upsert")
    _, update = _first_and_update(spark, tables, work)
    return case_job.apply_case_updates(
        spark, f"{work}/records-1", update, f"{work}/records-2", f"{work}/postings-2"
    )


def case_postings_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Store the postings of files modified before the split, then merge in those of the later files."""
    work = fresh_work_dir(spark, "case-postings")
    for run, records in enumerate(_first_and_update(spark, tables, work)):
        postings_job.add_postings(records, f"{work}/postings", run)
    return postings_job.current_postings(spark, f"{work}/postings")


def case_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Postings the case job builds from the record snapshot it has just written."""
    return _annotated_index(spark, tables).postings


def term_document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return search.term_document_frequency(case_postings(spark, tables))


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_requests", "request_id")


def case_search(spark: SparkSession, tables: str) -> DataFrame:
    """Hits of every request; requests with an unknown field or no terms are listed in a table."""
    requests = _requests(spark, tables)
    rejected = f"{fresh_work_dir(spark, 'rejected-requests')}/rejected"
    search.invalid_requests(requests).write.parquet(rejected)
    return search.search_cases(requests, case_postings(spark, tables))


def case_phrase_search(spark: SparkSession, tables: str) -> DataFrame:
    """Cases that hold the words of a request side by side and in order, by field."""
    return phrases.search_phrases(_requests(spark, tables), _annotated_index(spark, tables).records)


def search_hit_counts(spark: SparkSession, tables: str) -> DataFrame:
    requests = _requests(spark, tables)
    return search.search_hit_counts(requests, search.search_cases(requests, case_postings(spark, tables)))


def search_term_counts(spark: SparkSession, tables: str) -> DataFrame:
    return search.search_term_counts(_requests(spark, tables))


def search_spelling(spark: SparkSession, tables: str) -> DataFrame:
    """Spellings to suggest for search terms that no case contains."""
    return spelling.suggest_spellings(_requests(spark, tables), case_postings(spark, tables))


def case_search_ranked(spark: SparkSession, tables: str) -> DataFrame:
    return search.search_ranked(_requests(spark, tables), case_postings(spark, tables))


def case_sentence_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    return ngrams.ngram_index(cases.sentence_lines(_winners(spark, tables, "sentences_raw")), 2, 5)


def catchphrase_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return cases.catchphrase_frequency(_winners(spark, tables, "catchphrases"))


# ---------------------------------------------------------------- learned tagger


def _held_out(file_id):
    """Replies of files whose id ends in 0 are kept out of training to measure the tagger."""
    return file_id % 10 == 0


def _trained_tagger(spark: SparkSession, tables: str):
    tokens = _reply_tokens(spark, tables)
    return tagger.train(tokens.where(~_held_out(F.col("file_id"))))


def _learned_tagging(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Train on non-held-out replies, tag every winning sentence, score the held-out files.

    Writes the tags and the per-label scores to a new work folder and returns
    both as read back.
    """
    winners = written(_winners(spark, tables, "file_id", "sentences_raw", "sentence_ids"), "case-winners")
    sentences = cases.case_sentences(winners)
    model = _trained_tagger(spark, tables)
    work = fresh_work_dir(spark, "learned-tagger")
    tagger.tag(model, sentences).write.parquet(f"{work}/tags")
    tags = spark.read.parquet(f"{work}/tags")
    held = winners.where(_held_out(F.col("file_id")))
    gold = tagger.gold_tokens(
        _annotations_tokens_with_time(spark, tables).where(_held_out(F.col("file_id"))), sentences, held
    )
    tagger.label_scores(tags.join(held.select("id"), "id", "left_semi"), gold).write.parquet(f"{work}/scores")
    return tags, spark.read.parquet(f"{work}/scores")


def learned_entity_tagger(spark: SparkSession, tables: str) -> DataFrame:
    """Every token of every winning case sentence, labelled by a tagger learned from replies."""
    return _learned_tagging(spark, tables)[0]


def learned_tagger_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out precision, recall and F1 per entity label of the learned tagger."""
    return _learned_tagging(spark, tables)[1]


def _annotations_tokens_with_time(spark: SparkSession, tables: str) -> DataFrame:
    times = _annotations(spark, tables).select("annotation_id", "annotated_at")
    return _reply_tokens(spark, tables).join(times, "annotation_id")


def model_entity_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Entity sets per case from a statistical model run inside the tasks.

    The model here is the learned tagger, saved to the work folder and loaded
    once per task from there, as a caller's own model would be.
    """
    path = f"{fresh_work_dir(spark, 'entity-model')}/model"
    tagger.save(_trained_tagger(spark, tables), path)
    winners = _winners(spark, tables)
    tags = entities.tag_with_model(cases.case_sentences(winners), lambda: tagger.SentencePredictor(path))
    found = winners.select("id").join(entities.entity_sets_by(tags, "id"), "id", "left")
    none = F.array().cast("array<string>")
    return found.select("id", *[F.coalesce(field, none).alias(field) for field in entities.ENTITY_LABELS])
