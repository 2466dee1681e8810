"""Stream versions of the jobs: incremental, checkpointed, replay-safe."""
