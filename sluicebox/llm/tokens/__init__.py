"""Byte-pair encoding (BPE) with a given vocabulary: encoding, decoding and prefix token counts."""
