{split}
