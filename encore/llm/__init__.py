"""Preparation of text for training language models: near-duplicate joins,
URL rules, licence scans, benchmark decontamination, web archives, embedding
deduplication, toxicity and language models, sequence packing, main-text
extraction, dataset manifests, hard negatives and personal data. Each module holds one operator and the job that applies it to the
landed tables."""
