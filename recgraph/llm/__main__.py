"""CLI entry point for the corpus jobs: ``python -m recgraph.llm JOB DATA_DIR --output FOLDER``."""

from recgraph.cli import main
from recgraph.llm.exact_dedup import exact_duplicates
from recgraph.llm.html_extraction import main_texts
from recgraph.llm.lm_scoring import language_model_scores
from recgraph.llm.mixing import source_mix
from recgraph.llm.near_dedup import near_duplicates
from recgraph.llm.neighbours import nearest_embeddings
from recgraph.llm.substring_dedup import repeated_passages
from recgraph.llm.tokenization import sentencepiece_tokens
from recgraph.llm.toxicity import toxicity_scores
from recgraph.llm.warc import archived_pages

JOBS = (
    archived_pages,
    exact_duplicates,
    language_model_scores,
    main_texts,
    near_duplicates,
    nearest_embeddings,
    repeated_passages,
    sentencepiece_tokens,
    source_mix,
    toxicity_scores,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
