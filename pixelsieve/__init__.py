"""pixelsieve: Spark DataFrame operators for real-versus-generated image detection.

The library covers the whole workload of an image classification pipeline:
ingest labelled image folders, validate and preprocess pixels, embed images in
batches with a caller-supplied network, train and apply MLlib classifiers,
evaluate the stored predictions, and audit every stage for lost or malformed
rows. Every operator takes and returns DataFrames so Catalyst plans the work.
"""

__all__ = ["session"]
