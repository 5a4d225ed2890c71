"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and general parameters and returns a DataFrame
or written files; ``jobs`` applies them to the tables of a folder.

``quality``        rule failures per document, judged by how its host behaves
``near_copies``    SimHash fingerprints linked within a few bits
``contamination``  benchmark items found in training documents by alignment
``personal_data``  personal data spans: fixed patterns and a trained selector
``bpe``            byte-pair encoding and decoding through a tokenization automaton
``language_model`` a hidden Markov model of word sequences
``html``           the main text of web pages
``licenses``       license statements by set containment
``repeats``        byte strings that an earlier document already holds
``periodicity``    stretches of words that repeat with a period
``phrases``        word sequences that hold together, per language
``secrets``        credentials: known forms and random tokens
``sharding``       a uniform shuffle of all records into equal shards
"""
