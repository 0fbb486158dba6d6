"""Multi-stage jobs: the staged index build, its resumable and incremental
variants, and the threshold job over keyed value files."""
