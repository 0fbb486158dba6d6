"""The staged build's folders: order, layout, atomic publication and resume."""

import glob
import os

import pytest

from termforge.plans.build import index_build
from termforge.plans.jobs import threshold_job
from termforge.sources.stopwords import StopList
from tests.conftest import lines_df

# A made-up corpus; "bad line" is deliberately malformed.
CORPUS = [
    "1,the cat sat on the mat",
    "2,The dog;cat/dog",
    '10 well-known "cat" isn\'t cat.',
    "3,the on",
    "4",
    "0,x y z",
    "0,x",
    "bad line",
] + [f"{i},w{i % 7} v{i % 3} cat" for i in range(20, 80)]
STOPS = StopList.of(["the", "on", "t"])


def folder_lines(path):
    """Lines of a text folder, part files in name order."""
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().split("\n")[:-1])
    return out


def build(spark, root, **kw):
    lines = lines_df(spark, CORPUS).repartition(3)
    paths = [f"{root}/{n}" for n in ("tf", "postings", "index", "lengths")]
    return index_build(lines, STOPS, *paths, quarantine_path=f"{root}/quarantine", **kw), paths


def test_folders_are_ordered_by_key_bytes(spark, workdir):
    built, (tf, postings, index, lengths) = build(spark, workdir)
    tf_keys = [l.split("\t")[0].encode() for l in folder_lines(tf)]
    assert tf_keys == sorted(tf_keys) and len(tf_keys) == len(set(tf_keys))
    for path in (postings, index):
        terms = [l.split("\t")[0].encode() for l in folder_lines(path)]
        assert terms == sorted(terms)
    ids = [l.split("\t")[0].encode() for l in folder_lines(lengths)]
    assert ids == sorted(ids) and len(ids) == built.n_docs == len(CORPUS) - 1
    assert "cat.@10\t1" in folder_lines(tf)
    assert built.n_malformed == 1


def test_existing_output_folder_fails(spark, workdir):
    build(spark, workdir)
    with pytest.raises(FileExistsError):
        build(spark, workdir)


def test_resume_finishes_with_the_uninterrupted_outputs(spark, workdir):
    whole, whole_paths = build(spark, f"{workdir}/whole")
    for stop_after in ("term_frequencies", "document_lengths", "postings"):
        root = f"{workdir}/resumed-{stop_after}"
        build(spark, root, resume=True, stop_after=stop_after)
        # A crashed attempt leaves a hidden staging folder; it is never read.
        os.makedirs(f"{root}/.index.staging-crashed", exist_ok=True)
        with open(f"{root}/.index.staging-crashed/part-00000", "w") as f:
            f.write("garbage\n")
        again, paths = build(spark, root, resume=True)
        again, paths = build(spark, root, resume=True)
        for a, b in zip(whole_paths, paths):
            assert folder_lines(a) == folder_lines(b)
        assert again.n_docs == whole.n_docs
        got = sorted((r.term, r.df, r.idf) for r in again.index.collect())
        assert got == sorted((r.term, r.df, r.idf) for r in whole.index.collect())


def test_half_copied_folder_is_set_aside_and_rebuilt(spark, workdir):
    _, paths = build(spark, f"{workdir}/whole")
    root = f"{workdir}/half"
    build(spark, root, resume=True, stop_after="term_frequencies")
    # As a copy that was cut short leaves it: a part file and the marker are missing.
    os.unlink(f"{root}/tf/_COMPLETE")
    os.unlink(sorted(glob.glob(f"{root}/tf/part-*"))[-1])
    _, again = build(spark, root, resume=True)
    assert [folder_lines(p) for p in again] == [folder_lines(p) for p in paths]
    assert len(glob.glob(f"{root}/tf.incomplete-*")) == 1


def test_threshold_job_writes_sorted_key_value_lines(spark, workdir):
    lines = lines_df(spark, ["2001 10 20 30", "2002 99 x 31", "2002 31", "  2003   5   45  ", "2004 80 -2", "2005", ""], key="line_no")
    report = threshold_job(lines, f"{workdir}/out", quarantine=f"{workdir}/q")
    assert folder_lines(f"{workdir}/out") == ["2002\t31", "2002\t31", "2003\t45"]
    assert report.n_read == 7 and report.n_malformed == 2


def test_threshold_job_over_text_files(spark, workdir):
    from termforge.plans.jobs import threshold_job_files

    with open(f"{workdir}/values.txt", "w", encoding="utf-8") as f:
        f.write("2001 10 20 30\n2002 99 x 31\n  2003   5   45  \n2004 n/a\n2002 40\n")
    report = threshold_job_files(spark, f"{workdir}/values.txt", f"{workdir}/out", quarantine_path=f"{workdir}/q")
    assert folder_lines(f"{workdir}/out") == ["2002\t31", "2002\t40", "2003\t45"]
    assert report.n_read == 5 and report.n_malformed == 1


def test_term_frequency_job_reports_n(spark, workdir):
    from termforge.plans.jobs import term_frequency_job

    lines = lines_df(spark, CORPUS)
    with_quarantine = term_frequency_job(lines, STOPS, f"{workdir}/a", quarantine=f"{workdir}/q")
    without = term_frequency_job(lines, STOPS, f"{workdir}/b")
    assert with_quarantine.n_docs == without.n_docs == len(CORPUS) - 1
    assert with_quarantine.n_malformed == 1
    assert folder_lines(f"{workdir}/a") == folder_lines(f"{workdir}/b")


@pytest.fixture(scope="module")
def sound_build(spark):
    import tempfile

    return build(spark, tempfile.mkdtemp(prefix="termforge-test-"))[0]


# For each check: the folder to corrupt, and the corruption (lines in, lines out), made up for the test.
CORRUPTIONS = {
    "sum_tf_equals_sum_doc_len": ("term_frequencies", lambda lines: lines[1:]),
    "df_equals_postings": ("postings", lambda lines: [l.replace("cat\t 1/1 ", "cat\t ") for l in lines]),
    "df_within_n": ("index", lambda lines: ["cat\t" + "1/1 " * 999 + " [ 0.5 ] "] + lines),
    "idf_not_negative": ("index", lambda lines: [l.replace("[ ", "[ -") for l in lines]),
    "postings_ids_known": ("postings", lambda lines: [l.replace(" 1/1 ", " 12345/1 ") for l in lines]),
    "lengths_cover_lines": ("document_lengths", lambda lines: lines[1:]),
}


def test_integrity_checks_pass_on_a_sound_build(spark, sound_build):
    from termforge.plans.integrity import integrity_checks
    from termforge.sources.corpus import parse_corpus

    rows = integrity_checks(spark, sound_build, parse_corpus(lines_df(spark, CORPUS))).collect()
    assert {r.check_name for r in rows if r.ok} == set(CORRUPTIONS)


@pytest.mark.parametrize("check", CORRUPTIONS)
def test_integrity_check_sees_a_corrupted_output(spark, workdir, sound_build, check):
    import dataclasses

    from termforge.plans.integrity import IntegrityError, integrity_checks
    from termforge.sources.corpus import parse_corpus

    name, corrupt = CORRUPTIONS[check]
    lines = corrupt(folder_lines(sound_build.paths[name]))
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.text(f"{workdir}/corrupted")
    broken = dataclasses.replace(sound_build, paths={**sound_build.paths, name: f"{workdir}/corrupted"})
    parsed = parse_corpus(lines_df(spark, CORPUS))
    rows = {r.check_name: r.ok for r in integrity_checks(spark, broken, parsed, fail=False).collect()}
    assert rows[check] is False
    with pytest.raises(IntegrityError):
        integrity_checks(spark, broken, parsed)


def test_build_from_text_files(spark, workdir):
    from termforge.plans.build import index_build_files
    from termforge.sources.stopwords import read_stopwords

    import os

    os.makedirs(f"{workdir}/corpus")
    with open(f"{workdir}/corpus/part-0.txt", "w", encoding="utf-8") as f:
        f.write("1,the cat sat\n2 The dog;cat\n")
    with open(f"{workdir}/corpus/part-1.txt", "w", encoding="utf-8") as f:
        f.write("1,cat again\nbad line\n")  # made-up lines; the second is malformed
    with open(f"{workdir}/stop.txt", "w", encoding="utf-8") as f:
        f.write("the\nthe\non \n\n")
    assert sorted(r.term for r in read_stopwords(spark, f"{workdir}/stop.txt").collect()) == ["", "on ", "the"]
    out = [f"{workdir}/out/{n}" for n in ("tf", "postings", "index", "lengths")]
    built = index_build_files(spark, f"{workdir}/corpus", f"{workdir}/stop.txt", *out,
                              quarantine_path=f"{workdir}/out/q")
    assert built.n_docs == 3 and built.n_malformed == 1
    assert folder_lines(out[0]) == ["The@2\t1", "again@1\t1", "cat@1\t2", "cat@2\t1", "dog@2\t1", "sat@1\t1"]
    assert "cat\t 1/2 2/1  " in folder_lines(out[1])
    assert sorted(folder_lines(out[3])) == ["1\t2", "1\t2", "2\t3"]
