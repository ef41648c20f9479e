"""Structured Streaming jobs: paper intake and design-request answering and counting.

Each job reads its table folder as a file stream, keeps its state in a checkpoint under
the shared checkpoint folder, and upserts or appends into a result table written one
folder per micro-batch, so a retried batch overwrites only itself.
"""
