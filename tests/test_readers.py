"""The text-file readers on small files made up for the tests."""

from citeweave.sources.tables import read_edge_list, read_labeled_pairs, read_nodes


def test_node_file(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text(
        '1,1999,"A title, with comma","Ann A., Bo B.",J. Phys,"Two\nlines and ""quotes"""\n2,late,Plain,,,\nx,2001,No id,,,text\n')
    got = [tuple(r) for r in read_nodes(spark, str(tmp_path / "nodes.csv")).collect()]
    assert got == [
        (1, 1999, "A title, with comma", "Ann A., Bo B.", "J. Phys", 'Two\nlines and "quotes"'),
        (2, None, "Plain", None, None, None), (None, 2001, "No id", None, None, "text")]


def test_pair_file(spark, tmp_path):
    (tmp_path / "pairs.txt").write_text("1 2 1\n3 4\n5 x 0\n")
    assert [tuple(r) for r in read_labeled_pairs(spark, str(tmp_path / "pairs.txt")).collect()] == [(1, 2, 1), (3, 4, None), (5, None, 0)]


def test_edge_file(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# head\n1\t2\n\n3 4\n")
    assert [tuple(r) for r in read_edge_list(spark, str(tmp_path / "edges.txt"), "#").collect()] == [(1, 2), (None, None)]
