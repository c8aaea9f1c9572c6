"""Pages of very different length are read in batches of bounded size."""

import numpy as np

from recordgate.llm import page_text
from recordgate.llm.page_text import BlockLabeller, block_vectors, page_blocks


def test_a_long_page_does_not_widen_the_batch_of_short_ones(monkeypatch):
    sizes, batch = [], BlockLabeller._batch

    def watched(pages):
        found = batch(pages)
        sizes.append((len(pages), found[0].shape[0] * found[0].shape[1]))
        return found

    monkeypatch.setattr(BlockLabeller, "_batch", staticmethod(watched))
    monkeypatch.setattr(page_text, "BATCH_BLOCKS", 500)
    pages = [block_vectors(page_blocks("<ul>" + "<li>one more item" * n + "</ul>")) for n in [3, 0, 900, *range(1, 70), 450]]
    model = BlockLabeller()
    together = model.probabilities(pages)
    assert all(blocks <= 500 for pages_read, blocks in sizes if pages_read > 1)
    assert sum(n for n, _ in sizes) == len(pages) - 1
    for page, found in zip(pages, together):
        np.testing.assert_allclose(found, model.probabilities([page])[0], rtol=1e-4, atol=1e-6)
