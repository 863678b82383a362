"""Multi-step jobs: incremental loads, publishing, the daily run, crawling."""
