from reelwire.cli import main

main()
