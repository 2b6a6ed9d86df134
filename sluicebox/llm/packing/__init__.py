"""Pack tokenized documents into fixed-length training sequences, splitting only long documents."""
